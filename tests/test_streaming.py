"""Streaming jobs on made-up streams: files arrive in two legs with a restart between."""

import tempfile

from churnlens import schema as S
from churnlens.operators import changes as CH
from churnlens.operators import cleaning as C
from churnlens.operators import modeling as M
from churnlens.plans import models as MD
from churnlens.sources import exports as X
from churnlens.streaming import jobs as SJ
from tests.conftest import data_dir
from tests.test_changes_units import _feed, _subscribers


def _fresh():
    return tempfile.mkdtemp(prefix="churnlens-stream-")


def _run_two_legs(spark, chunks, schema, start, between=None):
    """Write chunks one file at a time; run the job after the first half and again at the end."""
    source, state = _fresh(), _fresh()
    half = len(chunks) // 2
    for i, leg in enumerate((chunks[:half], chunks[half:])):
        for rows in leg:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        query = start(SJ.read_parquet_stream(spark, source, schema, 1), state)
        query.awaitTermination()
        assert query.exception() is None
        if between is not None and i == 0:
            between(state)
    return state


def _chunks(rows, n):
    size = (len(rows) + n - 1) // n
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def _in_arrival_order(rows):
    return sorted(rows, key=lambda r: (r[4], r[0]))


def test_upsert_stream_equals_batch_merge(spark):
    rows = _in_arrival_order(_feed())
    state = _run_two_legs(spark, _chunks(rows, 4), S.CHANGE_SCHEMA, SJ.start_upsert_stream)
    subs = _subscribers(spark)
    streamed = SJ.current_subscribers(spark, subs, state)
    batch = CH.merge_changes(subs, spark.createDataFrame(rows, S.CHANGE_SCHEMA))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_upsert_stream_with_compaction_between_runs(spark):
    rows = _in_arrival_order(_feed())
    state = _run_two_legs(spark, _chunks(rows, 4), S.CHANGE_SCHEMA, SJ.start_upsert_stream,
                          between=lambda st: SJ.compact_upserts(spark, st))
    assert SJ.compact_upserts(spark, state) is not None
    subs = _subscribers(spark)
    streamed = SJ.current_subscribers(spark, subs, state)
    batch = CH.merge_changes(subs, spark.createDataFrame(rows, S.CHANGE_SCHEMA))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_change_count_stream_counts_late_changes_once(spark):
    rows = _in_arrival_order(_feed())[::-1]  # the newest first: every later batch is behind by arrival time
    state = _run_two_legs(spark, _chunks(rows, 4), S.CHANGE_SCHEMA, SJ.start_change_count_stream)
    streamed = sorted(map(tuple, SJ.change_counts(spark, state).collect()), key=str)
    batch = sorted(map(tuple, CH.daily_change_counts(spark.createDataFrame(rows, S.CHANGE_SCHEMA)).collect()), key=str)
    assert streamed == batch
    assert sum(r[2] for r in streamed) == len({r[0] for r in rows})


def test_class_balance_stream_equals_a_batch_count(spark):
    base = [tuple(r) for r in _subscribers(spark).collect()]
    rows = base + [(f"{i:04d}-XXXXX", *r[1:-1], c) for i, (r, c) in enumerate(zip(base * 4, ["Yes", None, "No", "yes"] * 5))]
    state = _run_two_legs(spark, _chunks(rows, 5), S.SUBSCRIBER_SCHEMA, SJ.start_class_balance_stream)
    got = {r.Churn: r.n for r in SJ.class_balance(spark, state).collect()}
    expected = {}
    for r in rows:
        expected[r[-1]] = expected.get(r[-1], 0) + 1
    assert got == expected


def test_ingest_stream_waits_for_late_headers(spark):
    # Made-up export lines; export 1's data lines arrive before its header, export 3 never gets one.
    header = S.EXPECTED_EXPORT_HEADER
    rec = "0001-AAAAA,Male,1,No,No,3,Yes,No,DSL,No,No,No,No,No,No,One year,No,Mailed check,30.0,90,Yes"
    lines = [
        [(1, 2, rec), (1, 3, header), (2, 1, header)],
        [(2, 2, rec.replace("AAAAA", "BBBBB")), (2, 3, "bad,line")],
        [(1, 1, header), (1, 4, "")],
        [(1, 5, rec.replace(",3,", ",x,")), (2, 4, rec), (3, 2, rec), (3, 3, "bad,line")],
    ]
    state = _run_two_legs(spark, lines, S.EXPORT_LINE_SCHEMA, SJ.start_export_ingest_stream)
    everything = spark.createDataFrame([r for chunk in lines for r in chunk], S.EXPORT_LINE_SCHEMA)
    valid, quarantined = X.ingest_exports(everything)
    assert sorted(map(tuple, SJ.ingested_rows(spark, state).collect())) == sorted(map(tuple, valid.collect()))
    streamed_bad = sorted(map(tuple, SJ.quarantined_lines(spark, state).collect()))
    assert streamed_bad == sorted(map(tuple, quarantined.collect()))


def test_scoring_stream_scores_each_change_once(spark):
    root = data_dir("sf0.001")
    prepared = MD.prepare(spark, root)
    path = MD.fitted_model_path(spark, root, "gbt")
    changes = spark.read.parquet(f"{root}/subscriber_changes.parquet")
    rows = _in_arrival_order([tuple(r) for r in changes.collect()])
    state = _run_two_legs(
        spark, _chunks(rows, 4), S.CHANGE_SCHEMA,
        lambda stream, st: SJ.start_scoring_stream(stream, path, prepared.positive, prepared.negative, st),
    )
    streamed = {r.change_id: r.p_positive for r in SJ.change_scores(spark, state).collect()}
    upserts = C.typed_subscribers(CH.dedupe_changes(changes).where(changes.op.isin(*S.UPSERT_OPS)))
    model = MD.load_model(path, "gbt")
    batch = M.score(model, M.add_features(upserts), prepared.positive, prepared.negative)
    expected = {r.change_id: r.p_positive for r in batch.collect()}
    assert SJ.change_scores(spark, state).count() == len(streamed) == len(expected)
    assert streamed == expected


def test_epoch_reads_take_one_marked_attempt_per_batch(spark):
    import os

    from pyspark.sql import types as T

    from churnlens.streaming import epochs

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    path = _fresh()
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    epochs.write_epoch(first, path, 0)
    epochs.write_epoch(first, path, 0)  # a replay of batch 0 writes an identical second attempt
    # An attempt of batch 1 that stopped before its mark was written.
    spark.createDataFrame([("z", 99)], schema).write.parquet(os.path.join(path, "epoch=1", "run=unfinished"))
    epochs.write_epoch(spark.createDataFrame([("c", 3)], schema), path, 1)
    epochs.write_epoch(spark.createDataFrame([("d", 4)], schema), path, 2)  # not committed yet
    got = sorted(tuple(r) for r in epochs.read_epochs_until(spark, path, schema, 1).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]
    assert sorted(tuple(r) for r in epochs.read_epoch(spark, path, schema, 2).collect()) == [("d", 4)]
    assert epochs.read_epochs_until(spark, _fresh(), schema, 5).count() == 0

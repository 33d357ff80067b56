"""Streaming jobs over the change feed, the subscriber extract and the CSV exports.

Every job is started with ``start_*`` on a streaming DataFrame and a state
folder (which holds its checkpoint and outputs); the matching reader returns
the job's result table as of the last committed batch. Running a job with an
available-now trigger processes what has arrived and stops; starting it again
with the same state folder continues where it stopped.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnlens import schema as S
from churnlens.functions.text import utc_date
from churnlens.operators import changes as CH
from churnlens.operators import cleaning as C
from churnlens.operators import modeling as M
from churnlens.sources import exports as X
from churnlens.streaming.epochs import (
    last_committed_batch,
    read_committed,
    read_epoch,
    read_epochs_after,
    read_epochs_until,
    write_epoch,
)

def checkpoint_of(state_dir: str) -> str:
    return os.path.join(state_dir, "checkpoint")


def read_parquet_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                        files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; files are taken in arrival order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(df: DataFrame, state_dir: str, batch_fn, name: str) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_of(state_dir))
        .trigger(availableNow=True)
        .start()
    )


# --- current subscriber table ------------------------------------------------

_LATEST_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType(), True),
    T.StructField("last", T.StructType(
        [T.StructField("changed_at", T.TimestampType(), True),
         T.StructField("change_id", T.LongType(), True),
         T.StructField("op", T.StringType(), True)]
        + [T.StructField(n, t, True) for n, t in S.SUBSCRIBER_FIELDS[1:]]
    ), True),
])


def start_upsert_stream(changes: DataFrame, state_dir: str) -> StreamingQuery:
    """Merge each batch of changes into the current-table state.

    A batch is reduced to the last valid change per key (a max in source
    order, so copies and late arrivals need no special case) and stored as
    that batch's delta; bad-op changes go to a quarantine folder instead.
    """
    latest_dir = os.path.join(state_dir, "latest")
    quarantine_dir = os.path.join(state_dir, "quarantine")

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        write_epoch(CH.latest_records(batch), latest_dir, epoch_id)
        write_epoch(batch.where(~CH.is_valid_op()), quarantine_dir, epoch_id)
        batch.unpersist()

    return _start(changes, state_dir, merge_batch, "subscriber_upserts")


def _snapshots_dir(state_dir: str) -> str:
    return os.path.join(state_dir, "snapshots")


def _snapshot_marks_dir(state_dir: str) -> str:
    return os.path.join(state_dir, "snapshot_marks")


def _latest_snapshot(spark: SparkSession, state_dir: str) -> tuple[int | None, DataFrame | None]:
    """The newest complete snapshot: (last batch it covers, its rows).

    A snapshot counts only once its mark is written, after the snapshot
    itself, so a compaction that stopped half-way is ignored.
    """
    try:
        marks = spark.read.schema("upto long, run string").parquet(_snapshot_marks_dir(state_dir))
    except AnalysisException:
        return None, None
    newest = marks.orderBy(F.col("upto").desc(), F.col("run").asc()).first()
    if newest is None:
        return None, None
    folder = os.path.join(_snapshots_dir(state_dir), f"upto={newest.upto}", f"run={newest.run}")
    return newest.upto, spark.read.schema(_LATEST_SCHEMA).parquet(folder)


def _committed_latest(spark: SparkSession, state_dir: str) -> tuple[int | None, DataFrame]:
    """Last change per key over every committed batch: the newest snapshot plus later deltas."""
    last = last_committed_batch(spark, checkpoint_of(state_dir))
    deltas_dir = os.path.join(state_dir, "latest")
    upto, snapshot = _latest_snapshot(spark, state_dir)
    if snapshot is None:
        return last, CH.combine_latest(read_epochs_until(spark, deltas_dir, _LATEST_SCHEMA, last))
    newer = read_epochs_after(spark, deltas_dir, _LATEST_SCHEMA, upto, last)
    return last, CH.combine_latest(snapshot.unionByName(newer))


def compact_upserts(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the committed batches' deltas into one snapshot, so later reads stay small.

    Returns the last batch the snapshot covers. Readers use the newest
    complete snapshot and only the deltas after it; compacting again writes
    another snapshot with the same rows. Nothing is removed.
    """
    last, latest = _committed_latest(spark, state_dir)
    if last is None:
        return None
    run = uuid.uuid4().hex
    latest.write.mode("errorifexists").parquet(
        os.path.join(_snapshots_dir(state_dir), f"upto={last}", f"run={run}")
    )
    mark = spark.createDataFrame([(last, run)], "upto long, run string")
    mark.write.mode("append").parquet(_snapshot_marks_dir(state_dir))
    return last


def current_subscribers(spark: SparkSession, subscribers: DataFrame, state_dir: str) -> DataFrame:
    """The starting subscriber table with every committed batch of changes applied."""
    _, latest = _committed_latest(spark, state_dir)
    return CH.apply_latest(subscribers, latest)


# --- daily change counts -----------------------------------------------------

_DAY_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType(), True),
    T.StructField("day", T.DateType(), True),
    T.StructField("op", T.StringType(), True),
])


def start_change_count_stream(changes: DataFrame, state_dir: str) -> StreamingQuery:
    """Keep each change's UTC day of changed_at and op, for counting when read.

    A redelivered change is an identical row, however long after the first
    one it comes, so the reader takes the stored rows distinct.
    """
    days_dir = os.path.join(state_dir, "days")

    def keep_days(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select("change_id", utc_date("changed_at").alias("day"), "op").distinct(), days_dir, epoch_id)

    return _start(changes, state_dir, keep_days, "change_counts")


def change_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct changes per day and op over every committed batch."""
    days = read_committed(spark, os.path.join(state_dir, "days"), checkpoint_of(state_dir), _DAY_SCHEMA)
    return days.distinct().groupBy("day", "op").agg(F.count(F.lit(1)).alias("n"))


# --- running class balance ---------------------------------------------------

_BALANCE_SCHEMA = T.StructType([
    T.StructField(S.LABEL, T.StringType(), True),
    T.StructField("n", T.LongType(), True),
])


def start_class_balance_stream(subscribers: DataFrame, state_dir: str) -> StreamingQuery:
    """Count rows per Churn value as the extract streams in (repeated rows counted)."""
    counts_dir = os.path.join(state_dir, "counts")

    def count_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.groupBy(S.LABEL).agg(F.count(F.lit(1)).alias("n")), counts_dir, epoch_id)

    return _start(subscribers, state_dir, count_batch, "class_balance")


def class_balance(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = read_committed(spark, os.path.join(state_dir, "counts"), checkpoint_of(state_dir), _BALANCE_SCHEMA)
    return parts.groupBy(S.LABEL).agg(F.sum("n").cast(T.LongType()).alias("n"))


# --- scoring changes as they arrive -------------------------------------------

def start_scoring_stream(changes: DataFrame, model_path: str, positive: float, negative: float,
                         state_dir: str) -> StreamingQuery:
    """Score each inserted or updated record with a saved boosted-tree model.

    Records are cleaned as the batch jobs clean them (usable TotalCharges,
    MonthlyCharges present). Scores go to Spark's file sink, which commits
    each batch's files exactly once. A redelivered change gets the same score
    again; the reader takes the scores distinct.
    """
    model = GBTClassificationModel.load(model_path)
    upserts = changes.where(F.col("op").isin(*S.UPSERT_OPS))
    rows = M.add_features(C.typed_subscribers(upserts))
    scored = M.score(model, rows, positive, negative).select("change_id", S.KEY, "p_positive", "prediction")
    return (
        scored.writeStream.queryName("change_scores")
        .format("parquet")
        .option("path", os.path.join(state_dir, "scores"))
        .option("checkpointLocation", checkpoint_of(state_dir))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def change_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each change's score, as committed by the file sink (its log hides files of unfinished batches)."""
    return spark.read.parquet(os.path.join(state_dir, "scores")).distinct()


# --- ingesting export lines ----------------------------------------------------

_HEADER_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType(), True),
    T.StructField("header", T.StringType(), True),
])
_ROW_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType(), True), T.StructField("line_no", T.IntegerType(), True)]
    + [T.StructField(n, t, True) for n, t in S.SUBSCRIBER_FIELDS]
)
_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
])


def start_export_ingest_stream(lines: DataFrame, state_dir: str) -> StreamingQuery:
    """Parse export lines as they arrive, exactly as the batch ingest does.

    A line needs its file's header (line 1) to be classified. Lines whose
    header has not arrived yet wait in a pending set carried from batch to
    batch; every other line is parsed or quarantined in the batch that
    completes it.
    """
    headers_dir = os.path.join(state_dir, "headers")
    pending_dir = os.path.join(state_dir, "pending")
    rows_dir = os.path.join(state_dir, "rows")
    quarantine_dir = os.path.join(state_dir, "quarantine")

    def ingest_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        seen = read_epochs_until(spark, headers_dir, _HEADER_SCHEMA, epoch_id - 1 if epoch_id else None)
        headers = seen.unionByName(X.file_headers(batch)).persist()
        waiting = read_epoch(spark, pending_dir, S.EXPORT_LINE_SCHEMA, epoch_id - 1) if epoch_id else None
        candidates = batch.unionByName(waiting) if waiting is not None else batch
        ready = candidates.join(headers.select("export_id"), "export_id", "left_semi")
        classified = X.classify_lines(ready, headers).persist()
        valid, quarantined = X.parse_subscriber_lines(classified)
        write_epoch(valid, rows_dir, epoch_id)
        write_epoch(quarantined, quarantine_dir, epoch_id)
        write_epoch(X.file_headers(batch), headers_dir, epoch_id)
        write_epoch(candidates.join(headers.select("export_id"), "export_id", "left_anti"), pending_dir, epoch_id)
        for frame in (classified, headers, batch):
            frame.unpersist()

    return _start(lines, state_dir, ingest_batch, "export_ingest")


def _parsed_without_header(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lines still waiting for their file's header, parsed as the batch ingest parses a file without one."""
    last = last_committed_batch(spark, checkpoint_of(state_dir))
    if last is None:
        waiting = spark.createDataFrame([], S.EXPORT_LINE_SCHEMA)
    else:
        waiting = read_epoch(spark, os.path.join(state_dir, "pending"), S.EXPORT_LINE_SCHEMA, last)
    return X.ingest_exports(waiting)


def ingested_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = read_committed(spark, os.path.join(state_dir, "rows"), checkpoint_of(state_dir), _ROW_SCHEMA)
    return rows.unionByName(_parsed_without_header(spark, state_dir)[0])


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    lines = read_committed(spark, os.path.join(state_dir, "quarantine"), checkpoint_of(state_dir), _QUARANTINE_SCHEMA)
    return lines.unionByName(_parsed_without_header(spark, state_dir)[1])

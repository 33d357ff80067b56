"""Change-feed operators on made-up feeds, against a brute-force merge."""

import datetime as dt
import random

from churnlens import schema as S
from churnlens.operators import changes as CH

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
RECORD_NULLS = [None] * (len(S.RECORD_COLUMNS) - 1)


def _change(cid, key, op, minutes, churn, late_days=0):
    changed = T0 + dt.timedelta(minutes=minutes)
    ingested = changed + dt.timedelta(days=late_days, seconds=5)
    record = RECORD_NULLS + [churn] if op in ("insert", "update") else [None] * len(S.RECORD_COLUMNS)
    return (cid, key, op, changed, ingested, *record)


def _feed():
    rows = [
        _change(1, "A", "insert", 0, "No"),
        _change(2, "A", "update", 10, "Yes"),
        _change(3, "A", "update", 5, "No", late_days=3),      # late, older: loses
        _change(4, "B", "insert", 0, "No"),
        _change(5, "B", "delete", 20, None),
        _change(6, "C", "UPDATE", 30, "Yes"),                  # bad op: never applied
        _change(7, "D", "update", 40, "No"),
        _change(8, "D", "update", 40, "Yes"),                  # same second, larger id wins
        _change(9, "E", "delete", 0, None),
        _change(10, "E", "insert", 60 * 24 * 40, "No"),        # re-inserted a month later
    ]
    # A hot key with many changes spread over days, then redeliveries of some changes.
    rows += [_change(100 + i, "HOT", "update", i * 90, "No" if i % 3 else "Yes") for i in range(60)]
    rows += [rows[1], rows[4], rows[20]]
    return rows


def _subscribers(spark):
    base = [("A", *RECORD_NULLS, "No"), ("B", *RECORD_NULLS, "No"), ("C", *RECORD_NULLS, "No"),
            ("Z", *RECORD_NULLS, "No"), ("Z", *RECORD_NULLS, "No")]
    return spark.createDataFrame(base, S.SUBSCRIBER_SCHEMA)


def _brute_latest(rows):
    valid = {r[0]: r for r in rows if r[2] in S.VALID_OPS}
    latest = {}
    for r in valid.values():
        if r[1] not in latest or (r[3], r[0]) > (latest[r[1]][3], latest[r[1]][0]):
            latest[r[1]] = r
    return latest


def test_merge_matches_brute_force_and_ignores_arrival_order(spark):
    rows = _feed()
    latest = _brute_latest(rows)
    subs = _subscribers(spark)
    expected = sorted(
        [tuple(r) for r in subs.collect() if r.customerID not in latest]
        + [(k, *r[5:]) for k, r in latest.items() if r[2] != "delete"],
        key=str,
    )
    for seed in (1, 2):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        changes = spark.createDataFrame(shuffled, S.CHANGE_SCHEMA).repartition(3)
        merged = CH.merge_changes(subs, changes)
        assert sorted(map(tuple, merged.collect()), key=str) == expected
    again = CH.merge_changes(merged, changes)
    assert sorted(map(tuple, again.collect()), key=str) == expected


def test_latest_change_and_counts(spark):
    rows = _feed()
    df = CH.latest_change_per_subscriber(spark.createDataFrame(rows, S.CHANGE_SCHEMA))
    got = {r.customerID: (r.change_id, r.op, r.n_changes) for r in df.collect()}
    assert got["A"] == (2, "update", 3)
    assert got["D"] == (8, "update", 2)
    assert got["B"] == (5, "delete", 2)
    assert "C" not in got
    assert got["HOT"][2] == 60


def test_validate_flags_bad_ops_and_clock_skew_once(spark):
    rows = _feed() + [_change(11, "F", None, 0, "No"), _change(12, "G", "merge", 0, "No")]
    skewed = list(_change(13, "H", "update", 0, "No"))
    skewed[4] = skewed[3] - dt.timedelta(minutes=1)
    rows += [tuple(skewed), tuple(skewed)]
    df = CH.change_problems(spark.createDataFrame(rows, S.CHANGE_SCHEMA))
    assert sorted((r.change_id, r.reason) for r in df.collect()) == [
        (6, "bad_op"), (11, "bad_op"), (12, "bad_op"), (13, "clock_skew")]


def _brute_transitions(rows):
    valid = sorted({r[0]: r for r in rows if r[2] in S.VALID_OPS}.values(), key=lambda r: (r[1], r[3], r[0]))
    out = []
    for prev, cur in zip(valid, valid[1:]):
        if prev[1] != cur[1]:
            continue
        if cur[2] in S.UPSERT_OPS and cur[-1] == "Yes" and prev[2] in S.UPSERT_OPS and prev[-1] == "No":
            out.append(cur)
    return out


def test_transitions_match_brute_force_across_days(spark):
    rows = _feed()
    expected = _brute_transitions(rows)
    changes = spark.createDataFrame(rows, S.CHANGE_SCHEMA)
    got = CH.churn_transitions(changes).select("change_id").collect()
    assert sorted(r.change_id for r in got) == sorted(r[0] for r in expected)
    months = {str(r.month): (r.n_transitions, r.n_subscribers) for r in CH.monthly_churn_transitions(changes).collect()}
    assert sum(v[0] for v in months.values()) == len(expected)


def test_most_changed_ranks_with_ties_by_key(spark):
    rows = _feed()
    df = CH.most_changed(spark.createDataFrame(rows, S.CHANGE_SCHEMA), 3)
    got = [(r.rank, r.customerID, r.n_changes) for r in df.orderBy("rank").collect()]
    assert got == [(1, "HOT", 60), (2, "A", 3), (3, "B", 2)]

"""Change feed of the subscriber system: dedupe, validate, order, merge.

Changes arrive out of order, some twice, some days late. Source order is
``(changed_at, change_id)``: the larger change_id wins within the same second.
Everything here is independent of arrival order:

* the last change per key is ``max(struct(changed_at, change_id, ...))``, an
  associative, idempotent aggregate that Spark combines map-side, so a hot key
  (a test line receiving a tenth of all changes) is reduced before the exchange
  and redelivered copies have no effect;
* "previous change" questions use windows over (key, UTC day) buckets plus a
  small per-day carry-over, so no single key's history lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens import schema as S
from churnlens.functions.text import utc_date, utc_month


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id.

    Redelivered copies of a change are identical rows, so removing exact
    repeats removes them; as a plain distinct this is a hash aggregation on
    the row, with no per-column ``first`` buffers and no sort.
    """
    return changes.distinct()


def is_valid_op(op: Column | None = None) -> Column:
    """Exactly one of the three known operations; case and spaces count."""
    col = F.col("op") if op is None else op
    return col.isNotNull() & col.isin(*S.VALID_OPS)


def change_problems(changes: DataFrame) -> DataFrame:
    """One row per change and problem: ``bad_op`` and/or ``clock_skew``.

    Problems are rare, so rows are filtered before the dedupe shuffle: copies
    of a change are identical, so either all of them are flagged or none.
    """
    bad_op = ~is_valid_op()
    skew = F.col("ingested_at") < F.col("changed_at")
    flagged = changes.where(bad_op | skew).select("change_id", "customerID", "op", "changed_at", "ingested_at")
    unique = flagged.distinct()
    reasons = F.array(
        F.when(~is_valid_op(), F.lit("bad_op")),
        F.when(F.col("ingested_at") < F.col("changed_at"), F.lit("clock_skew")),
    )
    return unique.select(
        "change_id", "customerID", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")
    )


def split_valid(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes a merge may apply, quarantined changes with a bad op)."""
    return changes.where(is_valid_op()), changes.where(~is_valid_op())


def valid_changes(changes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Changes a merge may apply, each change_id once, optionally only some columns.

    Copies are identical, so projecting before the dedupe is equivalent and
    keeps the exchange narrow.
    """
    valid = changes.where(is_valid_op())
    return dedupe_changes(valid.select(*columns) if columns is not None else valid)


def _order_key(*payload: str) -> Column:
    return F.struct(F.col("changed_at"), F.col("change_id"), *[F.col(c) for c in payload])


def last_change_per_key(changes: DataFrame, payload: Sequence[str] = ("op",)) -> DataFrame:
    """The last change per customerID in source order, with the number of changes.

    ``changes`` must already be valid and deduplicated. The result has
    ``customerID, last`` (a struct of changed_at, change_id and ``payload``)
    and ``n_changes``.
    """
    return changes.groupBy("customerID").agg(
        F.max(_order_key(*payload)).alias("last"),
        F.count(F.lit(1)).alias("n_changes"),
    )


def latest_change_per_subscriber(changes: DataFrame) -> DataFrame:
    """customerID with change_id, op and changed_at of its last valid change and the count."""
    last = last_change_per_key(valid_changes(changes, ["customerID", "change_id", "changed_at", "op"]))
    return last.select(
        "customerID",
        F.col("last.change_id").alias("change_id"),
        F.col("last.op").alias("op"),
        F.col("last.changed_at").alias("changed_at"),
        "n_changes",
    )


def latest_records(changes: DataFrame) -> DataFrame:
    """Per customerID, its last valid change with the full record: ``customerID, last``.

    Copies and repeats do not change a max, so no dedupe shuffle is needed,
    and partial results (e.g. one per micro-batch) combine by taking the max
    again.
    """
    return (
        changes.where(is_valid_op())
        .groupBy("customerID")
        .agg(F.max(_order_key("op", *S.RECORD_COLUMNS)).alias("last"))
    )


def combine_latest(latest: DataFrame) -> DataFrame:
    """Fold several partial ``latest_records`` results into one row per key."""
    return latest.groupBy("customerID").agg(F.max("last").alias("last"))


def apply_latest(subscribers: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply per-key last changes to a subscriber table.

    Keys whose last change is an insert or update get exactly that record
    (both mean upsert); keys whose last change is a delete disappear; keys
    without a change keep their rows as they are, repeats included.
    """
    record = S.RECORD_COLUMNS
    upserts = latest.where(F.col("last.op") != F.lit(S.DELETE_OP)).select(
        "customerID", *[F.col(f"last.{c}").alias(c) for c in record]
    )
    untouched = subscribers.join(latest.select("customerID"), on="customerID", how="left_anti")
    return untouched.select(*S.SUBSCRIBER_COLUMNS).unionByName(upserts.select(*S.SUBSCRIBER_COLUMNS))


def merge_changes(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """The subscriber table after applying the change feed in source order.

    Bad-op changes are never applied. Merging the same changes again gives
    the same table, whatever their arrival order or number of copies.
    """
    return apply_latest(subscribers, latest_records(changes))


def previous_change(changes: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Each change with the payload of the key's previous change in source order.

    Adds a struct column ``prev`` (NULL for a key's first change). Within a
    (key, UTC day) bucket the previous row comes from a window; the first
    change of a bucket takes the last change of the key's latest earlier day,
    found in a per-(key, day) table whose size is bounded by keys x days.
    ``changes`` must be valid and deduplicated.
    """
    with_day = changes.withColumn("_day", utc_date("changed_at"))
    ordered = Window.partitionBy("customerID", "_day").orderBy("changed_at", "change_id")
    in_day = with_day.withColumn("_prev_in_day", F.lag(F.struct(*[F.col(c) for c in payload])).over(ordered))
    day_last = with_day.groupBy("customerID", "_day").agg(
        F.max(_order_key(*payload)).alias("_last")
    )
    by_day = Window.partitionBy("customerID").orderBy("_day")
    carried = day_last.select(
        "customerID",
        "_day",
        F.lag(F.struct(*[F.col(f"_last.{c}").alias(c) for c in payload])).over(by_day).alias("_prev_day"),
    )
    joined = in_day.join(carried, on=["customerID", "_day"], how="left")
    return joined.withColumn("prev", F.coalesce("_prev_in_day", "_prev_day")).drop(
        "_prev_in_day", "_prev_day", "_day"
    )


def churn_transitions(changes: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Valid upserts that flip a key from retained to churned.

    A transition is an insert or update with label exactly 'Yes' whose previous
    valid change is an insert or update with label exactly 'No'.
    """
    valid = valid_changes(changes, ["customerID", "change_id", "changed_at", "op", label])
    with_prev = previous_change(valid, ["op", label])
    upsert = F.col("op").isin(*S.UPSERT_OPS)
    prev_upsert = F.col("prev.op").isin(*S.UPSERT_OPS)
    return with_prev.where(
        upsert & (F.col(label) == F.lit(S.CHURNED))
        & prev_upsert & (F.col(f"prev.{label}") == F.lit(S.RETAINED))
    )


def monthly_churn_transitions(changes: DataFrame) -> DataFrame:
    """Transitions and distinct subscribers with one, per UTC month of the change."""
    flips = churn_transitions(changes)
    return flips.groupBy(utc_month("changed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.count_distinct("customerID").alias("n_subscribers"),
    )


def most_changed(changes: DataFrame, k: int = 20) -> DataFrame:
    """The k keys with the most distinct changes (any op), ranked, ties by key.

    Counting is a partially aggregated groupBy; the top k is a
    take-ordered (per-task top k, then a merge of k rows per task).
    """
    counts = dedupe_changes(changes.select("change_id", "customerID")).groupBy("customerID").agg(
        F.count(F.lit(1)).alias("n_changes")
    )
    top = counts.orderBy(F.col("n_changes").desc(), F.col("customerID").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_changes").desc(), F.col("customerID").asc()))
    return top.select(rank.alias("rank"), "customerID", "n_changes")


def daily_change_counts(changes: DataFrame) -> DataFrame:
    """Distinct changes per UTC day of changed_at and op (NULL op a group of its own)."""
    unique = dedupe_changes(changes.select("change_id", "op", "changed_at"))
    return unique.groupBy(utc_date("changed_at").alias("day"), "op").agg(F.count(F.lit(1)).alias("n"))


def arrival_delay_by_month(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delay between a change and its arrival, summarised per UTC month of the change."""
    unique = dedupe_changes(changes.select("change_id", "changed_at", "ingested_at"))
    delay = (F.unix_micros("ingested_at") - F.unix_micros("changed_at")) / F.lit(1_000_000.0)
    quantiles = F.percentile_approx(delay, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    summary = unique.groupBy(utc_month("changed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(delay > F.lit(86_400.0)).alias("n_over_a_day"),
        F.count_if(delay < F.lit(0.0)).alias("n_clock_skew"),
        quantiles.alias("_q"),
    )
    return summary.select(
        "month", "n_changes", "n_over_a_day", "n_clock_skew",
        F.get("_q", 0).alias("p50_delay_s"), F.get("_q", 1).alias("p90_delay_s"), F.get("_q", 2).alias("p99_delay_s"),
    )

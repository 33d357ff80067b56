"""Subscriber records over time: versions with their spans, and the active base per month.

A change counts by ``changed_at``, however late it arrived, and redelivered copies
have no effect. One subscriber may hold a large share of all changes, so no step
puts a subscriber's history into one task: neighbours in time are found within
(subscriber, UTC day) and from a table with one row per such day, and months are
summed up by aggregates that combine before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens import schema as S
from churnlens.functions.text import utc_date, utc_month
from churnlens.operators.changes import is_valid_op, valid_changes


def with_next_change(changes: DataFrame) -> DataFrame:
    """Add ``valid_to``: the ``changed_at`` of the subscriber's next change, NULL for the last.

    ``changes`` must be valid and deduplicated.
    """
    by_day = changes.withColumn("_day", utc_date("changed_at"))
    in_day = Window.partitionBy("customerID", "_day").orderBy("changed_at", "change_id")
    days = by_day.groupBy("customerID", "_day").agg(F.min("changed_at").alias("_first"))
    following = days.select("customerID", "_day", F.lead("_first").over(
        Window.partitionBy("customerID").orderBy("_day")).alias("_next_day"))
    return (
        by_day.withColumn("_next", F.lead("changed_at").over(in_day))
        .join(following, ["customerID", "_day"])
        .withColumn("valid_to", F.coalesce("_next", "_next_day"))
        .drop("_day", "_next", "_next_day")
    )


def record_versions(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every record, with the time from which and up to which it was valid.

    Rows of ``subscribers`` are the starting state and have no ``change_id`` and
    ``valid_from``. A delete ends a version and has none of its own. A version
    replaced within the same second stays, with an empty span. The versions
    without a ``valid_to`` are the merged subscriber table.
    """
    span = ["change_id", "valid_from", "valid_to"]
    first = changes.where(is_valid_op()).groupBy("customerID").agg(F.min("changed_at").alias("valid_to"))
    start = subscribers.select(S.SUBSCRIBER_COLUMNS).join(first, "customerID", "left").withColumns({
        "change_id": F.lit(None).cast("long"), "valid_from": F.lit(None).cast("timestamp")})
    later = with_next_change(valid_changes(changes)).where(F.col("op") != S.DELETE_OP).withColumnRenamed("changed_at", "valid_from")
    return start.select(*S.SUBSCRIBER_COLUMNS, *span).unionByName(later.select(*S.SUBSCRIBER_COLUMNS, *span))


def _is_active(label: str | Column = S.LABEL) -> Column:
    return F.coalesce((F.col(label) if isinstance(label, str) else label) == S.RETAINED, F.lit(False))


def _keeps_active() -> Column:
    """Whether a valid change leaves its subscriber active."""
    return _is_active() & (F.col("op") != S.DELETE_OP)


def _month_ends(changes: DataFrame) -> DataFrame:
    """``customerID, month, is_active``: how each month with changes left a subscriber."""
    last = F.max(F.struct("changed_at", "change_id", _keeps_active().alias("is_active")))
    return (
        changes.where(is_valid_op())
        .groupBy("customerID", utc_month("changed_at").alias("month"))
        .agg(last.alias("last"))
        .select("customerID", "month", "last.is_active")
    )


def activity_flips(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """``customerID, month, was_active, is_active`` for each month in which a subscriber changed.

    A subscriber is active while any of its rows says that it has not left. Only
    the last change of a month matters, and months without changes have no row.
    """
    started = subscribers.groupBy("customerID").agg(F.max(_is_active()).alias("_started"))
    earlier = F.lag("is_active").over(Window.partitionBy("customerID").orderBy("month"))
    return (
        _month_ends(changes).withColumn("_earlier", earlier)
        .join(started, "customerID", "left")
        .select("customerID", "month", F.coalesce("_earlier", "_started", F.lit(False)).alias("was_active"), "is_active")
    )


def monthly_base(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Opening, gained, lost and closing active subscribers and the churn rate of every month.

    The result has a row for each month from the first change to the last, so
    the running total over them spans few rows.
    """
    gained, lost = F.col("is_active") & ~F.col("was_active"), F.col("was_active") & ~F.col("is_active")
    moved = activity_flips(subscribers, changes).groupBy("month").agg(
        F.count_if(gained).alias("gained"), F.count_if(lost).alias("lost"))
    start = subscribers.where(_is_active()).agg(F.count_distinct("customerID").alias("start"))
    months = moved.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    every = months.join(moved, "month", "left").fillna(0).join(F.broadcast(start))  # `start` is one row
    closing = F.col("start") + F.sum(F.col("gained") - F.col("lost")).over(Window.orderBy("month"))
    return every.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("gained") + F.col("lost")).select(
        "month", "opening", "gained", "lost", "closing", F.try_divide("lost", "opening").alias("churn_rate"))


def active_spans(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Each active record that stood at the start of a month, with the ``first`` and ``last`` such month.

    Only the last change of a month can stand at the start of the next one. A
    record stands until the month of the subscriber's next change, and ``lost``
    says that the subscriber was lost in that month, the last one; in earlier
    months nothing happened. The span ends with the month of the last change of all.
    """
    attributes = [c for c in S.SUBSCRIBER_COLUMNS if c != S.LABEL]
    month, by_month = utc_month("changed_at"), Window.partitionBy("customerID").orderBy("month")
    valid, ends = changes.where(is_valid_op()), _month_ends(changes)
    follow = ends.select("customerID", "month", "is_active", F.lead("month").over(by_month).alias("_until"),
                         F.lead("is_active").over(by_month).alias("_stays"))
    later = (
        valid.where(_keeps_active())
        .groupBy("customerID", month.alias("month"))
        .agg(F.max(F.struct("changed_at", "change_id", *attributes[1:])).alias("_record"))
        .join(follow.where("is_active"), ["customerID", "month"])
        .select("customerID", *(F.col("_record")[c].alias(c) for c in attributes[1:]),
                F.add_months("month", 1).alias("_from"), "_until", "_stays")
    )
    first = ends.groupBy("customerID").agg(F.min(F.struct("month", "is_active")).alias("_first"))
    start = subscribers.where(_is_active()).join(first, "customerID", "left").select(
        *attributes, F.lit(None).cast("date").alias("_from"), F.col("_first.month").alias("_until"), F.col("_first.is_active").alias("_stays"))
    whole = valid.agg(F.min(month).alias("_begin"), F.max(month).alias("_end"))
    return (
        start.unionByName(later).join(F.broadcast(whole))  # `whole` is one row
        .select(*attributes, F.coalesce("_from", "_begin").alias("first"), F.coalesce("_until", "_end").alias("last"),
                F.coalesce(~F.col("_stays"), F.lit(False)).alias("lost"))
        .where("first <= last")
    )


def observations_in(spans: DataFrame, month: Column) -> DataFrame:
    """What ``active_spans`` say of a ``month``: the records standing at its start, and whether they were ``lost`` in it."""
    attributes = [c for c in S.SUBSCRIBER_COLUMNS if c != S.LABEL]
    return spans.where(month.between(F.col("first"), F.col("last"))).select(
        month.alias("month"), *attributes, (F.col("lost") & (month == F.col("last"))).alias("lost"))


def monthly_observations(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Each active record as it stood at the start of each month, and whether its subscriber was ``lost`` in it.

    A record counts in every month that starts within its span, so nothing
    that happened later can show in it. Someone lost and regained within the
    month was not lost. Months run from the first change to the last.
    """
    months = F.explode(F.expr("sequence(first, last, interval 1 month)"))
    return observations_in(active_spans(subscribers, changes).withColumn("_month", months), F.col("_month"))


def restated_base(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Each month's lost and closing subscribers as known when it ended, and as known now.

    A change is known from the month in which it had both happened and arrived.
    What was known of a subscriber at a month's end is then the latest change
    of all months up to it, a running maximum over one row per subscriber and
    month. Changes that arrived in a month but happened earlier also alter how
    that month opened.
    """
    happened = utc_month("changed_at")
    known = F.greatest(happened, utc_month("ingested_at"))
    state = F.struct("changed_at", "change_id", (_is_active() & (F.col("op") != S.DELETE_OP)).alias("active"))
    valid = changes.where(is_valid_op())
    monthly = valid.groupBy("customerID", known.alias("month")).agg(
        F.max(state).alias("_any"), F.max(F.when(happened < known, state)).alias("_old"))
    earlier = F.max("_any").over(
        Window.partitionBy("customerID").orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    started = subscribers.groupBy("customerID").agg(F.max(_is_active()).alias("_started"))

    def active(latest: Column) -> Column:
        return F.coalesce(latest["active"], F.col("_started"), F.lit(False))

    views = monthly.withColumn("_earlier", earlier).join(started, "customerID", "left").select(
        "month", active(F.col("_earlier")).alias("before"),
        active(F.greatest("_earlier", "_old")).alias("opening"), active(F.greatest("_earlier", "_any")).alias("closing"))
    then = views.groupBy("month").agg(
        F.count_if(F.expr("opening AND NOT closing")).alias("lost_then"),
        (F.count_if("closing") - F.count_if("before")).alias("_gain"))
    late = valid.where(utc_month("ingested_at") > happened).groupBy(happened.alias("month")).agg(
        F.count_distinct("change_id").alias("n_late"))
    start = subscribers.where(_is_active()).agg(F.count_distinct("customerID").alias("_start"))
    now = monthly_base(subscribers, changes).select("month", F.col("lost").alias("lost_now"), F.col("closing").alias("closing_now"))
    every = now.join(then, "month", "left").join(late, "month", "left").fillna(0).join(F.broadcast(start))  # one row
    closing_then = F.col("_start") + F.sum("_gain").over(Window.orderBy("month"))
    return every.select("month", "lost_then", "lost_now", closing_then.alias("closing_then"), "closing_now", "n_late")


def changed_charge(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """``customerID`` of those whose monthly charge changed: ids once, in any order.

    That is the case if two inserts or updates state different charges, or if
    they state one that the subscriber has nowhere in ``subscribers`` although it
    has a charge there. Least and greatest charge decide, so copies don't matter.
    """
    charge = F.col(S.MONTHLY)
    stated = changes.where(F.col("op").isin(*S.UPSERT_OPS) & charge.isNotNull()).groupBy("customerID").agg(
        F.min(charge).alias("least"), F.max(charge).alias("greatest"))
    known = subscribers.where(charge.isNotNull()).select("customerID", charge.alias("known"))
    compared = stated.join(known, "customerID", "left").groupBy("customerID").agg(
        F.max(F.col("least") < F.col("greatest")).alias("two"),
        F.max(F.col("known") == F.col("least")).alias("same"),
    )
    return compared.where("two OR NOT same").select("customerID")


def survival_curve(rows: DataFrame, group: str = "Contract", months: str = "tenure", label: str = S.LABEL) -> DataFrame:
    """Share of each group still there after each month of tenure, by the product-limit estimate.

    Those who have not left count as at risk up to their own tenure. The windows
    run over one row per group and month, not over subscribers.
    """
    counted = rows.groupBy(group, months).agg(
        F.count("*").alias("_n"), F.count_if(F.col(label) == S.CHURNED).alias("n_churned"))
    longer = Window.partitionBy(group).orderBy(F.desc(months))
    so_far = Window.partitionBy(group).orderBy(months).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counted.withColumn("n_at_risk", F.sum("_n").over(longer))
    stayed = F.product(1 - F.col("n_churned") / F.col("n_at_risk")).over(so_far)
    return at_risk.select(group, months, "n_at_risk", "n_churned", stayed.alias("survival"))

"""Jobs over the change feed: dedupe, validate, order, merge and summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens import schema as S
from churnlens.operators import changes as CH
from churnlens.operators import cleaning as C
from churnlens.operators import profiling as P
from churnlens.plans.cleaning import clean_subscribers_sql
from churnlens.session import fresh_path
from churnlens.sources import tables

_VALID_OPS_SQL = "('insert', 'update', 'delete')"
_RECORD = ", ".join(S.RECORD_COLUMNS)

# Changes a merge may apply, each change_id once (copies are identical rows).
VALID_CHANGES_SQL = f"SELECT DISTINCT * FROM subscriber_changes WHERE op IN {_VALID_OPS_SQL}"

# The last valid change per customerID in source order, with the change count.
LAST_VALID_CHANGES_SQL = (
    f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) AS rn, "
    f"count(*) OVER (PARTITION BY customerID) AS n_changes FROM ({VALID_CHANGES_SQL}) v) r WHERE rn = 1"
)

DISTINCT_CHANGES_SQL = "SELECT DISTINCT * FROM subscriber_changes"


def distinct_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed with each change_id once, nothing else dropped."""
    return CH.dedupe_changes(tables.subscriber_changes(spark, root))


CHANGE_PROBLEMS_SQL = (
    "WITH u AS (SELECT DISTINCT change_id, customerID, op, changed_at, ingested_at FROM subscriber_changes) "
    f"SELECT change_id, customerID, 'bad_op' AS reason FROM u WHERE op IS NULL OR op NOT IN {_VALID_OPS_SQL} "
    "UNION ALL SELECT change_id, customerID, 'clock_skew' AS reason FROM u WHERE ingested_at < changed_at"
)


def change_problems(spark: SparkSession, root: str) -> DataFrame:
    """Changes with a bad op (quarantined from merges) or with ingestion before the change."""
    return CH.change_problems(tables.subscriber_changes(spark, root))


def quarantine_bad_ops(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(changes a merge may apply, quarantined bad-op changes)."""
    return CH.split_valid(tables.subscriber_changes(spark, root))


QUARANTINED_CHANGES_SQL = (
    f"SELECT DISTINCT * FROM subscriber_changes WHERE op IS NULL OR op NOT IN {_VALID_OPS_SQL}"
)


def quarantined_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bad-op changes, each once, with all their columns: what no merge may apply."""
    _, bad = quarantine_bad_ops(spark, root)
    return CH.dedupe_changes(bad)


def check_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """List the problems of the change feed, and write the changes that no merge may apply to a quarantine."""
    quarantined_changes(spark, root).write.mode("errorifexists").parquet(out or fresh_path(spark, "quarantine", "changes"))
    return change_problems(spark, root)


LATEST_CHANGE_SQL = (
    f"SELECT customerID, change_id, op, changed_at, CAST(n_changes AS BIGINT) AS n_changes FROM ({LAST_VALID_CHANGES_SQL}) l"
)


def latest_change(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's last valid change in source order and its number of valid changes."""
    return CH.latest_change_per_subscriber(tables.subscriber_changes(spark, root))


MERGED_SUBSCRIBERS_SQL = (
    f"WITH last AS ({LAST_VALID_CHANGES_SQL}) "
    "SELECT s.* FROM subscribers s WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.customerID = s.customerID) "
    f"UNION ALL SELECT customerID, {_RECORD} FROM last WHERE op <> 'delete'"
)


def merged_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The subscriber table with the change feed applied, lazily."""
    return CH.merge_changes(tables.subscribers(spark, root), tables.subscriber_changes(spark, root))


def write_merged_subscribers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the subscriber table, write it, and return what was written.

    ``out`` must be a new folder (by default a fresh one under the shared
    folder); re-running on the same inputs writes a table with the same rows.
    """
    target = out or fresh_path(spark, "tables", "current_subscribers")
    merged_subscribers(spark, root).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


CURRENT_CLASS_BALANCE_SQL = (
    f"WITH merged AS ({MERGED_SUBSCRIBERS_SQL}) "
    f"SELECT Churn, CAST(count(*) AS BIGINT) AS n FROM ({clean_subscribers_sql('merged')}) c GROUP BY Churn"
)


def current_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of the merged, cleaned subscriber base."""
    return P.group_count(C.clean_subscribers(merged_subscribers(spark, root)), [S.LABEL])


MONTHLY_CHURN_TRANSITIONS_SQL = (
    "WITH v AS (SELECT DISTINCT change_id, customerID, op, changed_at, Churn FROM subscriber_changes "
    f"WHERE op IN {_VALID_OPS_SQL}), "
    "p AS (SELECT *, lag(op) OVER w AS prev_op, lag(Churn) OVER w AS prev_churn FROM v "
    "WINDOW w AS (PARTITION BY customerID ORDER BY changed_at, change_id)) "
    "SELECT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month, "
    "CAST(count(*) AS BIGINT) AS n_transitions, CAST(count(DISTINCT customerID) AS BIGINT) AS n_subscribers "
    "FROM p WHERE op IN ('insert', 'update') AND Churn = 'Yes' AND prev_op IN ('insert', 'update') "
    "AND prev_churn = 'No' GROUP BY 1"
)


def monthly_churn_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Retained-to-churned flips per UTC month, and the subscribers who flipped."""
    return CH.monthly_churn_transitions(tables.subscriber_changes(spark, root))


MOST_CHANGED_SUBSCRIBERS_SQL = (
    "WITH c AS (SELECT customerID, count(DISTINCT change_id) AS n FROM subscriber_changes GROUP BY customerID) "
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, customerID) AS INTEGER) AS rank, customerID, "
    "CAST(n AS BIGINT) AS n_changes FROM c ORDER BY n DESC, customerID LIMIT 20"
)


def most_changed_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The 20 subscribers with the most distinct changes, ranked."""
    return CH.most_changed(tables.subscriber_changes(spark, root), 20)


DAILY_CHANGE_COUNTS_SQL = (
    "SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, op, CAST(count(DISTINCT change_id) AS BIGINT) AS n "
    "FROM subscriber_changes GROUP BY 1, 2"
)


def daily_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes per UTC day of changed_at and op, read at once."""
    return CH.daily_change_counts(tables.subscriber_changes(spark, root))


def change_arrival_delay(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC month of changed_at: how late changes arrive.

    Counts distinct changes, those arriving more than a day late and those
    stamped as ingested before they happened (clock skew), and approximate
    median, 90th and 99th percentiles of the delay in seconds (rank error
    1/accuracy). These figures size how long a stream must wait for late data.
    """
    return CH.arrival_delay_by_month(tables.subscriber_changes(spark, root), accuracy)

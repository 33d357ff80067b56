"""Jobs over subscribers and their changes in time: versions, monthly base, price changes, survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schema as S
from churnlens.operators import association as A
from churnlens.operators import changes as CH
from churnlens.operators import cleaning as C
from churnlens.operators import history as H
from churnlens.plans.changes import MERGED_SUBSCRIBERS_SQL, VALID_CHANGES_SQL
from churnlens.plans.cleaning import CLEAN_SUBSCRIBERS_SQL
from churnlens.session import fresh_path
from churnlens.sources import tables

_COLUMNS = ", ".join(S.SUBSCRIBER_COLUMNS)

SUBSCRIBER_HISTORY_SQL = f"""
WITH valid AS ({VALID_CHANGES_SQL}),
followed AS (SELECT *, lead(changed_at) OVER (PARTITION BY customerID ORDER BY changed_at, change_id) AS valid_to FROM valid)
SELECT {_COLUMNS}, NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS valid_from,
       (SELECT min(changed_at) FROM valid v WHERE v.customerID = s.customerID) AS valid_to
FROM subscribers s
UNION ALL
SELECT {_COLUMNS}, change_id, changed_at, valid_to FROM followed WHERE op <> 'delete'
"""


def write_subscriber_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every version of every subscriber record with the span in which it was valid."""
    target = out or fresh_path(spark, "tables", "subscriber_history")
    versions = H.record_versions(tables.subscribers(spark, root), tables.subscriber_changes(spark, root))
    versions.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# The state at the start of every month, worked out anew for each subscriber and month.
MONTHLY_CHURN_REPORT_SQL = f"""
WITH valid AS (SELECT *, date_trunc('month', changed_at AT TIME ZONE 'UTC')::DATE AS own_month FROM ({VALID_CHANGES_SQL})),
moments AS (SELECT unnest(generate_series(min(own_month), max(own_month) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS moment FROM valid),
started AS (SELECT customerID, bool_or(coalesce(Churn = 'No', FALSE)) AS active FROM subscribers GROUP BY customerID),
known AS (SELECT customerID FROM subscribers UNION SELECT customerID FROM valid),
last AS (SELECT moment, customerID, arg_max(op <> 'delete' AND coalesce(Churn = 'No', FALSE), (changed_at, change_id)) AS active
         FROM moments JOIN valid ON own_month < moment GROUP BY ALL),
state AS (SELECT moment, customerID, coalesce(last.active, started.active, FALSE) AS active
          FROM moments CROSS JOIN known LEFT JOIN last USING (moment, customerID) LEFT JOIN started USING (customerID)),
months AS (SELECT a.moment AS month, count(*) FILTER (a.active) AS opening, count(*) FILTER (b.active AND NOT a.active) AS gained,
                  count(*) FILTER (a.active AND NOT b.active) AS lost, count(*) FILTER (b.active) AS closing
           FROM state a JOIN state b ON b.customerID = a.customerID AND b.moment = a.moment + INTERVAL 1 MONTH GROUP BY 1)
SELECT *, CASE WHEN opening > 0 THEN lost / opening END AS churn_rate FROM months
"""


def monthly_churn_report(spark: SparkSession, root: str) -> DataFrame:
    """The active base month by month: opening, gained, lost, closing and churn rate."""
    return H.monthly_base(tables.subscribers(spark, root), tables.subscriber_changes(spark, root))


def _state_sql(moment: str, changes: str) -> str:
    """The subscriber table at a moment, from the valid changes among ``changes`` made before it."""
    return f"""
    (WITH last AS (SELECT * FROM (SELECT DISTINCT * FROM {changes}) v WHERE changed_at < {moment}
                   QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) = 1)
     SELECT * FROM subscribers s WHERE NOT EXISTS (FROM last l WHERE l.customerID = s.customerID)
     UNION ALL SELECT {_COLUMNS} FROM last WHERE op <> 'delete')"""


_OBSERVED = ", ".join(c for c in S.SUBSCRIBER_COLUMNS if c != S.LABEL)


def monthly_observations_sql(month: str) -> str:
    """The observations of one month (its first day as text), from the states at its start and its end."""
    start, end = f"TIMESTAMPTZ '{month} 00:00:00+00'", f"(TIMESTAMPTZ '{month} 00:00:00+00' + INTERVAL 1 MONTH)"
    return f"""
    WITH valid AS ({VALID_CHANGES_SQL}), opening AS {_state_sql(start, "valid")}, closing AS {_state_sql(end, "valid")}
    SELECT DATE '{month}' AS month, {_OBSERVED},
           customerID NOT IN (SELECT customerID FROM closing WHERE Churn = 'No') AS lost
    FROM opening WHERE Churn = 'No'"""


def write_monthly_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the table a forward-looking churn model learns from, one folder per month.

    A record stands for many months, so the records are written once with their
    spans, and each month's folder is filled from these without moving rows.
    """
    target, held = out or fresh_path(spark, "tables", "monthly_observations"), fresh_path(spark, "tables", "active_spans")
    H.active_spans(tables.subscribers(spark, root), tables.subscriber_changes(spark, root)).write.parquet(held)
    spans = spark.read.parquet(held)
    schema = H.observations_in(spans, F.col("first")).schema
    spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy("month").parquet(target)
    months = spans.agg(F.min("first").alias("a"), F.max("last").alias("b")).where("a IS NOT NULL")
    for month, in months.select(F.explode(F.expr("sequence(a, b, interval 1 month)"))).collect():
        H.observations_in(spans, F.lit(month)).drop("month").write.parquet(f"{target}/month={month}")
    return spark.read.schema(schema).parquet(target).select(schema.names)


def restated_month_sql(month: str) -> str:
    """One month's figures as known at its end and now, each from two whole states."""
    start, end = f"TIMESTAMPTZ '{month} 00:00:00+00'", f"(TIMESTAMPTZ '{month} 00:00:00+00' + INTERVAL 1 MONTH)"
    ids = "SELECT DISTINCT customerID FROM {} WHERE Churn = 'No'"
    states = {"a_then": _state_sql(start, "arrived"), "b_then": _state_sql(end, "arrived"),
              "a_now": _state_sql(start, "valid"), "b_now": _state_sql(end, "valid")}
    return f"""
    WITH valid AS ({VALID_CHANGES_SQL}), arrived AS (SELECT * FROM valid WHERE ingested_at < {end}),
    {", ".join(f"{name} AS ({ids.format(state)})" for name, state in states.items())}
    SELECT DATE '{month}' AS month,
           (SELECT count(*) FROM a_then WHERE customerID NOT IN (FROM b_then)) AS lost_then,
           (SELECT count(*) FROM a_now WHERE customerID NOT IN (FROM b_now)) AS lost_now,
           (SELECT count(*) FROM b_then) AS closing_then, (SELECT count(*) FROM b_now) AS closing_now,
           (SELECT count(*) FROM valid WHERE changed_at >= {start} AND changed_at < {end} AND ingested_at >= {end}) AS n_late"""


def churn_report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How far late changes restate each month's lost and closing subscribers."""
    return H.restated_base(tables.subscribers(spark, root), tables.subscriber_changes(spark, root))


PLAN_CHANGE_CHURN_SQL = f"""
WITH merged AS ({MERGED_SUBSCRIBERS_SQL}),
stated AS (SELECT customerID, MonthlyCharges AS charge FROM ({VALID_CHANGES_SQL}) WHERE op <> 'delete' AND charge IS NOT NULL),
known AS (SELECT customerID, MonthlyCharges AS charge FROM subscribers WHERE charge IS NOT NULL),
changed AS (
    SELECT customerID FROM stated GROUP BY customerID HAVING count(DISTINCT charge) > 1
    UNION
    SELECT customerID FROM stated s WHERE customerID IN (SELECT customerID FROM known)
        AND NOT EXISTS (FROM known k WHERE k.customerID = s.customerID AND k.charge = s.charge))
SELECT customerID IN (FROM changed) AS charge_changed, count(*)::BIGINT AS n,
       count(*) FILTER (Churn = 'Yes')::BIGINT AS n_churned, count(*) FILTER (Churn = 'Yes') / count(*) AS churn_rate
FROM merged WHERE Churn IN ('No', 'Yes') GROUP BY 1
"""


def plan_change_churn(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate of current subscribers whose monthly charge changed, and of the others."""
    subscribers, changes = tables.subscribers(spark, root), tables.subscriber_changes(spark, root)
    changed = H.changed_charge(subscribers, changes).withColumn("charge_changed", F.lit(True))
    rows = A.labelled_rows(CH.merge_changes(subscribers, changes)).select(S.KEY, S.LABEL).join(changed, S.KEY, "left")
    return A.churn_rate_by(rows.fillna(False, ["charge_changed"]), ["charge_changed"])


CHURN_SURVIVAL_CURVE_SQL = f"""
WITH counted AS (SELECT Contract, tenure, count(*) AS n, count(*) FILTER (Churn = 'Yes') AS n_churned
                 FROM ({CLEAN_SUBSCRIBERS_SQL}) WHERE Churn IN ('No', 'Yes') AND tenure IS NOT NULL GROUP BY ALL),
at_risk AS (SELECT a.Contract, a.tenure, a.n_churned, sum(b.n) AS n_at_risk
            FROM counted a JOIN counted b ON a.Contract IS NOT DISTINCT FROM b.Contract AND b.tenure >= a.tenure GROUP BY ALL)
SELECT a.Contract, a.tenure, a.n_at_risk::BIGINT AS n_at_risk, a.n_churned::BIGINT AS n_churned,
       product(1 - b.n_churned / b.n_at_risk) AS survival
FROM at_risk a JOIN at_risk b ON a.Contract IS NOT DISTINCT FROM b.Contract AND b.tenure <= a.tenure GROUP BY ALL
"""


def churn_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of each contract type's subscribers still there after each month of tenure."""
    rows = A.labelled_rows(C.clean_subscribers(tables.subscribers(spark, root)))
    return H.survival_curve(rows.where("tenure IS NOT NULL"))

"""Exploration jobs: profiles, class balance, crosstabs, churn rates, correlations.

All read the subscriber extract; most work on the cleaned rows. Each job is one
scan with one aggregation (plus a take-ordered for the preview).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.operators import association as A
from churnlens.operators import cleaning as C
from churnlens.operators import profiling as P
from churnlens.operators import quality as Q
from churnlens.plans.cleaning import CLEAN_SUBSCRIBERS_SQL, DECIMAL_REGEX_SQL, TYPED_SUBSCRIBERS_SQL, clean_subscribers_sql
from churnlens.plans.quality import STANDARDIZED_CATEGORIES_SQL
from churnlens.sources import tables
from churnlens.sources.views import RAW_VIEW, RECODED_VIEW, TYPED_VIEW, register_study_views, view_row_counts

# Columns of the study's first projection, in its order.
FIRST_STUDY_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "DeviceProtection",
]

# Attributes shown for the churned segment, in the study's order.
SEGMENT_COLUMNS = S.STUDY_CROSSTAB_COLUMNS + [S.LABEL]

CHARGE_COLUMNS = [S.MONTHLY, S.TOTAL]

_CLEAN = f"WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}) "
_LABELLED = f"WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), labelled AS (SELECT * FROM clean WHERE Churn IN ('No', 'Yes')) "


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.subscribers(spark, root)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_subscribers(_raw(spark, root))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return A.labelled_rows(_clean(spark, root))


# --- counts and projections -------------------------------------------------

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM subscribers"


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the raw extract."""
    return P.row_count(_raw(spark, root))


FIRST_STUDY_COLUMNS_SQL = f"SELECT {', '.join(FIRST_STUDY_COLUMNS)} FROM subscribers"


def first_study_columns(spark: SparkSession, root: str) -> DataFrame:
    """The first eleven study columns of the raw extract, in order."""
    return _raw(spark, root).select(*FIRST_STUDY_COLUMNS)


CHURNED_SEGMENT_SQL = _CLEAN + f"SELECT {', '.join(SEGMENT_COLUMNS)} FROM clean WHERE Churn = 'Yes'"


def churned_segment(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with Churn exactly 'Yes', with the compared attributes."""
    return P.keep_equal(_clean(spark, root), S.LABEL, S.CHURNED, SEGMENT_COLUMNS)


# Rows sharing a customerID are ordered by their other columns, NULL first, so
# the five rows are the same in every engine.
FIRST_FIVE_CLEAN_SQL = _CLEAN + "SELECT * FROM clean ORDER BY " + ", ".join(
    f"{c} ASC NULLS FIRST" for c in S.SUBSCRIBER_COLUMNS
) + " LIMIT 5"


def first_five_clean(spark: SparkSession, root: str) -> DataFrame:
    """The five cleaned rows with the smallest customerID (ties broken by the other columns)."""
    order = [F.col(c).asc_nulls_first() for c in S.SUBSCRIBER_COLUMNS]
    return P.first_rows(_clean(spark, root), 5, order)


LABEL_COUNTS_SQL = _CLEAN + (
    "SELECT CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS n_no, "
    "CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS n_yes FROM clean"
)


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Retained and churned cleaned rows, in one pass."""
    return P.label_counts(_clean(spark, root))


CLASS_BALANCE_SQL = _CLEAN + "SELECT Churn, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY Churn"


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows per Churn value, NULL a group of its own."""
    return P.group_count(_clean(spark, root), [S.LABEL])


_SERVICE_TUPLE = S.SERVICE_COLUMNS + [S.LABEL]
SERVICE_TUPLES_SQL = f"SELECT DISTINCT {', '.join(_SERVICE_TUPLE)} FROM ({TYPED_SUBSCRIBERS_SQL}) typed"


def service_tuples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tuples of the six services and the label, before the recode."""
    return P.distinct_combinations(C.typed_subscribers(_raw(spark, root)), _SERVICE_TUPLE)


STUDY_VIEW_COUNTS_SQL = (
    "SELECT 'main_view' AS view_name, CAST(count(*) AS BIGINT) AS n FROM subscribers UNION ALL "
    f"SELECT 'perf_df_view', CAST(count(*) AS BIGINT) FROM ({TYPED_SUBSCRIBERS_SQL}) t UNION ALL "
    f"SELECT 'renamed_view', CAST(count(*) AS BIGINT) FROM ({CLEAN_SUBSCRIBERS_SQL}) c"
)


def study_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Register raw, typed and recoded views and count each through SQL text."""
    register_study_views(_raw(spark, root))
    return view_row_counts(spark, [RAW_VIEW, TYPED_VIEW, RECODED_VIEW])


# --- typed summaries ---------------------------------------------------------

def _summary_sql(column: str, data_type: T.DataType, source: str, label: str, key: str) -> str:
    if isinstance(data_type, T.StringType):
        num = f"CASE WHEN regexp_full_match(trim({column}), {DECIMAL_REGEX_SQL}) THEN TRY_CAST(trim({column}) AS DOUBLE) END"
        text_min, text_max = f"min({column})", f"max({column})"
    else:
        num = f"CAST({column} AS DOUBLE)"
        text_min = text_max = "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{label}' AS {key}, CAST(count({column}) AS BIGINT) AS n, avg(num) AS mean, "
        f"stddev_samp(num) AS stddev, min(num) AS min_num, max(num) AS max_num, "
        f"{text_min} AS min_text, {text_max} AS max_text "
        f"FROM (SELECT {column}, {num} AS num FROM {source}) s"
    )


COLUMN_SUMMARIES_SQL = " UNION ALL ".join(
    _summary_sql(n, t, "subscribers", n, "column_name") for n, t in S.SUBSCRIBER_FIELDS
)


def column_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Typed summary of every raw column, numeric and text order kept apart."""
    return P.describe(_raw(spark, root))


TOTAL_REPAIR_SUMMARY_SQL = (
    _summary_sql("TotalCharges", T.StringType(), "subscribers", "raw", "stage")
    + " UNION ALL "
    + _summary_sql(
        "TotalCharges", T.StringType(),
        "(SELECT CASE WHEN TotalCharges = ' ' THEN NULL ELSE TotalCharges END AS TotalCharges FROM subscribers) b",
        "blank_to_null", "stage",
    )
)


def total_repair_summary(spark: SparkSession, root: str) -> DataFrame:
    """TotalCharges summarised as read and after single spaces become NULL."""
    return P.describe_stages(
        _raw(spark, root), S.TOTAL,
        {"raw": S.TOTAL, "blank_to_null": f"nullif({S.TOTAL}, ' ')"},
    )


def _segment_summary_sql(value: str, column: str) -> str:
    x = f"CAST({column} AS DOUBLE)"
    mean = (f"CAST(sum({column}) AS DOUBLE) / count({column})" if column == S.TOTAL else f"avg({x})")
    return (
        f"SELECT '{value}' AS Churn, '{column}' AS column_name, CAST(count({column}) AS BIGINT) AS n, "
        f"{mean} AS mean, stddev_samp({x}) AS stddev, min({x}) AS min_value, max({x}) AS max_value "
        f"FROM clean WHERE Churn = '{value}'"
    )


CHARGES_BY_SEGMENT_SQL = _CLEAN + " UNION ALL ".join(
    _segment_summary_sql(v, c) for v in (S.RETAINED, S.CHURNED) for c in CHARGE_COLUMNS
)


def charges_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and total charges summarised for retained and churned rows, one scan."""
    return P.describe_by_segment(_clean(spark, root), CHARGE_COLUMNS, S.LABEL, [S.RETAINED, S.CHURNED])


# --- crosstabs and rates -----------------------------------------------------

GENDER_CHURN_CROSSTAB_SQL = _LABELLED + (
    "SELECT CAST(gender AS VARCHAR) AS gender_Churn, "
    "CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS \"No\", "
    "CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS \"Yes\" "
    "FROM labelled GROUP BY gender"
)


def gender_churn_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Contingency table of gender against churn over the cleaned rows."""
    return A.crosstab(_clean(spark, root), "gender")


STUDY_CROSSTABS_SQL = _LABELLED + " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, "
    "CAST(count(*) FILTER (WHERE Churn = 'No') AS BIGINT) AS \"No\", "
    "CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS \"Yes\" "
    f"FROM labelled GROUP BY {a}"
    for a in S.STUDY_CROSSTAB_COLUMNS
)


def study_crosstabs(spark: SparkSession, root: str) -> DataFrame:
    """The study's eight attributes crossed with churn, in one scan."""
    return A.crosstab_many(_clean(spark, root), S.STUDY_CROSSTAB_COLUMNS)


def _rate_sql(select_keys: str, group_keys: str) -> str:
    return (
        f"SELECT {select_keys}, CAST(count(*) AS BIGINT) AS n, "
        "CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS n_churned, "
        "count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate "
        f"FROM labelled GROUP BY {group_keys}"
    )


CHURN_RATE_BY_ATTRIBUTE_SQL = _LABELLED + " UNION ALL ".join(
    _rate_sql(f"'{a}' AS attribute, CAST({a} AS VARCHAR) AS value", a) for a in S.ATTRIBUTE_COLUMNS
)


def churn_rate_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate of every value of every category attribute."""
    return A.churn_rate_by_attribute(_labelled(spark, root), S.ATTRIBUTE_COLUMNS)


CHURN_RATE_BY_TENURE_SQL = _LABELLED + _rate_sql("tenure", "tenure")


def churn_rate_by_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per month of tenure: the retention curve."""
    return A.churn_rate_by(_labelled(spark, root), ["tenure"])


_SERVICES = ", ".join(S.SERVICE_COLUMNS)
SERVICE_BUNDLE_CHURN_SQL = _LABELLED + _rate_sql(_SERVICES, _SERVICES)


def service_bundle_churn(spark: SparkSession, root: str) -> DataFrame:
    """Size and churn rate of each combination of the six add-on services."""
    return A.churn_rate_by(_labelled(spark, root), S.SERVICE_COLUMNS)


# --- correlations ------------------------------------------------------------

STUDY_PAIRS = [(S.MONTHLY, S.TOTAL), ("SeniorCitizen", S.MONTHLY), ("SeniorCitizen", S.TOTAL)]
CHURNED_INDICATOR = "churned"
MATRIX_VARIABLES = ["SeniorCitizen", "tenure", S.MONTHLY, S.TOTAL, CHURNED_INDICATOR]


def _churned_indicator() -> tuple[str, str]:
    return (
        CHURNED_INDICATOR,
        f"CASE WHEN {S.LABEL} = '{S.CHURNED}' THEN 1 WHEN {S.LABEL} = '{S.RETAINED}' THEN 0 END",
    )


def _pearson_sql(left: str, right: str) -> str:
    both = f"{left} IS NOT NULL AND {right} IS NOT NULL"
    x = f"CASE WHEN {both} THEN CAST({left} AS DOUBLE) END"
    y = f"CASE WHEN {both} THEN CAST({right} AS DOUBLE) END"
    denominator = f"(stddev_samp({x}) * stddev_samp({y}))"
    return (
        f"SELECT '{left}' AS left_column, '{right}' AS right_column, "
        f"CAST(count(*) FILTER (WHERE {both}) AS BIGINT) AS n, "
        f"CASE WHEN {denominator} > 0 THEN greatest(-1.0, least(1.0, covar_samp({x}, {y}) / {denominator})) END AS pearson "
        "FROM vars"
    )


_VARS_SQL = (
    f"WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), vars AS (SELECT *, "
    "CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS churned FROM clean) "
)

STUDY_CORRELATIONS_SQL = _VARS_SQL + " UNION ALL ".join(_pearson_sql(a, b) for a, b in STUDY_PAIRS)

CORRELATION_MATRIX_SQL = _VARS_SQL + " UNION ALL ".join(
    _pearson_sql(MATRIX_VARIABLES[i], MATRIX_VARIABLES[j])
    for i in range(len(MATRIX_VARIABLES)) for j in range(i + 1, len(MATRIX_VARIABLES))
)


def study_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of the study's three pairs, over complete pairs only."""
    return A.correlations(_clean(spark, root), STUDY_PAIRS)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among the numeric measures and the churn indicator, one pass."""
    variables = [v if v != CHURNED_INDICATOR else _churned_indicator() for v in MATRIX_VARIABLES]
    return A.correlation_matrix(_clean(spark, root), variables)


# --- sketches ----------------------------------------------------------------

def charge_quartiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the charges per churn segment (rank error 1/accuracy)."""
    return A.approx_quantiles(_labelled(spark, root), S.LABEL, CHARGE_COLUMNS, [0.25, 0.5, 0.75], accuracy)


def distinct_subscribers_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customerIDs per contract type in the raw extract."""
    return A.approx_distinct(_raw(spark, root), "Contract", S.KEY).withColumnRenamed(
        f"approx_{S.KEY}", "approx_subscribers"
    )


# --- retention by tenure band and contract --------------------------------------

TENURE_BAND_MONTHS = 12

TENURE_BAND_CHURN_SQL = _LABELLED + (
    "SELECT CASE WHEN tenure IS NULL THEN NULL ELSE "
    f"CAST((tenure // {TENURE_BAND_MONTHS}) * {TENURE_BAND_MONTHS} AS VARCHAR) || '-' || "
    f"CAST((tenure // {TENURE_BAND_MONTHS}) * {TENURE_BAND_MONTHS} + {TENURE_BAND_MONTHS - 1} AS VARCHAR) END "
    "AS tenure_band, Contract, CAST(count(*) AS BIGINT) AS n, "
    "CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS n_churned, "
    "count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate FROM labelled GROUP BY 1, 2"
)


def tenure_band_churn(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per band of 12 tenure months and contract type: the retention view by cohort age."""
    start = F.floor(F.col("tenure") / F.lit(TENURE_BAND_MONTHS)) * F.lit(TENURE_BAND_MONTHS)
    band = F.when(
        F.col("tenure").isNotNull(),
        F.concat(start.cast("string"), F.lit("-"), (start + F.lit(TENURE_BAND_MONTHS - 1)).cast("string")),
    )
    return A.churn_rate_by(_labelled(spark, root).withColumn("tenure_band", band), ["tenure_band", "Contract"])


PAYMENT_BILLING_CHURN_SQL = _LABELLED + _rate_sql("PaymentMethod, PaperlessBilling", "PaymentMethod, PaperlessBilling")


def payment_billing_churn(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate per payment method and paperless-billing choice, a segment pair the crosstabs leave out."""
    return A.churn_rate_by(_labelled(spark, root), ["PaymentMethod", "PaperlessBilling"])


# --- consistency of the charge total with tenure ---------------------------------

# Bands of TotalCharges / (tenure * MonthlyCharges), lower bounds inclusive.
CHARGE_RATIO_BANDS = [("below_0.5", 0.0), ("0.5_to_0.8", 0.5), ("0.8_to_1.25", 0.8), ("1.25_to_2", 1.25),
                      ("2_or_more", 2.0)]


def _ratio_band_sql(ratio: str) -> str:
    cases = " ".join(
        f"WHEN {ratio} >= {low} THEN '{name}'" for name, low in reversed(CHARGE_RATIO_BANDS[1:])
    )
    return f"CASE WHEN {ratio} IS NULL THEN NULL {cases} ELSE '{CHARGE_RATIO_BANDS[0][0]}' END"


_RATIO = "CAST(TotalCharges AS DOUBLE) / (tenure * MonthlyCharges)"

CHARGE_CONSISTENCY_SQL = _CLEAN + (
    f"SELECT {_ratio_band_sql(_RATIO)} AS ratio_band, CAST(count(*) AS BIGINT) AS n, "
    "CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS n_churned, "
    "count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate "
    "FROM clean WHERE tenure > 0 AND MonthlyCharges > 0 GROUP BY 1"
)


def charge_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Rows per band of TotalCharges over tenure times MonthlyCharges, with their churn rate.

    A total far from what the tenure and the current monthly charge imply
    points at a corrupted total or a changed plan; the bands show how common
    that is and whether such subscribers leave more.
    """
    clean = _clean(spark, root).where((F.col("tenure") > 0) & (F.col(S.MONTHLY) > 0))
    band = F.expr(_ratio_band_sql(_RATIO)).alias("ratio_band")
    return clean.groupBy(band).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(S.LABEL) == F.lit(S.CHURNED)).alias("n_churned"),
        (F.count_if(F.col(S.LABEL) == F.lit(S.CHURNED)) / F.count(F.lit(1))).alias("churn_rate"),
    )


def _cells_sql(columns: list[str]) -> str:
    """One row per present value of each row of ``numbered``, which has an ``id``."""
    return " UNION ALL ".join(
        f"SELECT id, Churn, {i} AS place, '{c}' AS name, CAST({c} AS VARCHAR) AS value FROM numbered WHERE {c} IS NOT NULL"
        for i, c in enumerate(columns))


CATEGORY_ASSOCIATION_SQL = f"""
WITH standardized AS ({STANDARDIZED_CATEGORIES_SQL}),
numbered AS (SELECT row_number() OVER () AS id, * FROM ({clean_subscribers_sql("standardized")})),
cells AS ({_cells_sql([*S.ATTRIBUTE_COLUMNS, S.LABEL])}),
seen AS (SELECT a.name AS l, b.name AS r, a.value AS lv, b.value AS rv, count(*) AS o
         FROM cells a JOIN cells b ON a.id = b.id AND a.place < b.place GROUP BY ALL),
lefts AS (SELECT l, r, lv, sum(o) AS nl FROM seen GROUP BY ALL),
rights AS (SELECT l, r, rv, sum(o) AS nr FROM seen GROUP BY ALL),
sizes AS (SELECT l, r, sum(o) AS n, least(count(DISTINCT lv), count(DISTINCT rv)) AS k FROM seen GROUP BY ALL),
grid AS (SELECT l, r, n, k, nl * nr / n AS e, coalesce(o, 0) AS o
         FROM lefts JOIN rights USING (l, r) JOIN sizes USING (l, r) LEFT JOIN seen USING (l, r, lv, rv)),
measured AS (SELECT l, r, n, k, sum((o - e) ** 2 / e) AS chi FROM grid GROUP BY ALL)
SELECT l AS left_column, r AS right_column, n::BIGINT AS n, CASE WHEN k > 1 THEN chi END AS chi_square,
       CASE WHEN k > 1 THEN sqrt(chi / (n * (k - 1))) END AS cramers_v FROM measured
"""


def category_association(spark: SparkSession, root: str) -> DataFrame:
    """How strongly every two category attributes, churn included, depend on each other."""
    rows = Q.standardize_categories(tables.subscribers(spark, root), tables.value_domains(spark, root))
    return A.category_association(C.clean_subscribers(rows), [*S.ATTRIBUTE_COLUMNS, S.LABEL])


CHURN_SEGMENTS_SQL = f"""
WITH numbered AS (SELECT row_number() OVER () AS id, * FROM ({CLEAN_SUBSCRIBERS_SQL}) WHERE Churn IN ('No', 'Yes')),
cells AS (SELECT *, {{'name': name, 'value': value}} AS c FROM ({_cells_sql(S.ATTRIBUTE_COLUMNS)})),
members AS (
    SELECT [] AS s, Churn FROM numbered UNION ALL SELECT [c], Churn FROM cells
    UNION ALL SELECT [a.c, b.c], a.Churn FROM cells a JOIN cells b ON a.id = b.id AND a.place < b.place
    UNION ALL SELECT [a.c, b.c, d.c], a.Churn FROM cells a JOIN cells b ON a.id = b.id AND a.place < b.place
              JOIN cells d ON d.id = b.id AND b.place < d.place),
rated AS (SELECT s, count(*) AS n, count(*) FILTER (Churn = 'Yes') AS n_churned, n_churned / n AS churn_rate
          FROM members GROUP BY s HAVING 100 * count(*) >= (SELECT count(*) FROM numbered)),
parts AS (SELECT s AS own, unnest([[], [s[1]], [s[2]], [s[3]], [s[1], s[2]], [s[1], s[3]], [s[2], s[3]]]) AS s FROM rated),
bars AS (SELECT own, max(churn_rate) AS bar FROM parts JOIN rated USING (s) WHERE len(s) < len(own) GROUP BY own)
SELECT s[1].name AS attribute_1, s[1].value AS value_1, s[2].name AS attribute_2, s[2].value AS value_2,
       s[3].name AS attribute_3, s[3].value AS value_3, n, n_churned, churn_rate
FROM rated JOIN bars ON own = s WHERE churn_rate > bar
"""


def churn_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of up to three attribute values that leave more often than any part of them suggests."""
    return A.churn_segments(A.labelled_rows(_clean(spark, root)), S.ATTRIBUTE_COLUMNS)

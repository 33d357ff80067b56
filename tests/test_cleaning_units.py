"""Edge cases of the cleaning and statistics operators on rows built here."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from churnlens.functions.text import decimal_or_null, utc_date
from churnlens.operators import association as A
from churnlens.operators import cleaning as C
from churnlens.operators import profiling as P


def test_decimal_conversion_rounds_half_up_and_never_fails(spark):
    cases = {
        " ": None, "": None, "abc": None, "10000": None, "9999.995": None, "NA": None,
        "1e3": None, "\t7": None, "1.005": Decimal("1.01"), " 12.5  ": Decimal("12.50"),
        "8550": Decimal("8550.00"), "-3.455": Decimal("-3.46"), ".5": Decimal("0.50"),
        "9999.994": Decimal("9999.99"), None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", decimal_or_null("t", 6, 2).alias("d")).collect()}
    assert got == cases


def test_blank_to_null_touches_only_a_single_space(spark):
    df = spark.createDataFrame([(v,) for v in [" ", "", "  ", " 5", "NA", None]], "TotalCharges string")
    once = C.blank_to_null(df)
    assert [r[0] for r in once.collect()] == [None, "", "  ", " 5", "NA", None]
    assert once.collect() == C.blank_to_null(once).collect()


def test_drop_missing_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert [r.x for r in C.drop_missing(df, ["x"]).collect()] == [1.0]


def test_count_missing_counts_null_and_empty_only(spark):
    df = spark.createDataFrame([("", 1), (" ", None), (None, 2), ("x", 3)], "s string, n int")
    assert {r.column_name: r.n for r in C.count_missing(df).collect()} == {"s": 2, "n": 1}


def test_clean_is_idempotent_and_partitions_the_input(spark, root):
    raw = spark.read.parquet(f"{root}/subscribers.parquet")
    once = C.clean_subscribers(raw)
    twice = C.clean_subscribers(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    kept = once.count()
    dropped = raw.where(decimal_or_null("TotalCharges").isNull()).count()
    assert kept + dropped == raw.count()


def test_recode_only_exact_value(spark):
    df = spark.createDataFrame(
        [("No internet service",), ("no internet service",), ("Yes",), (None,)], "OnlineSecurity string"
    )
    out = [r[0] for r in C.recode_category(df, ["OnlineSecurity"]).collect()]
    assert out == ["No", "no internet service", "Yes", None]


def test_crosstab_keeps_null_apart_from_the_text_null(spark):
    df = spark.createDataFrame(
        [(None, "Yes"), ("null", "No"), ("null", "Yes"), (None, "No"), ("a", "maybe")], "g string, Churn string"
    )
    got = {r.g_Churn: (r.No, r.Yes) for r in A.crosstab(df, "g").collect()}
    assert got == {None: (1, 1), "null": (1, 1)}


def test_correlation_reads_only_complete_pairs(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 6.0), (4, None)], "x int, y double")
    row = A.correlations(df, [("x", "y")]).first()
    assert row.n == 3 and math.isclose(row.pearson, 1.0)


def test_correlation_is_null_when_undefined(spark):
    const = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, 6.0)], "x int, y double")
    single = spark.createDataFrame([(1, 2.0)], "x int, y double")
    assert A.correlations(const, [("x", "y")]).first().pearson is None
    assert A.correlations(single, [("x", "y")]).first().pearson is None


def test_describe_keeps_text_and_numeric_order_apart(spark):
    df = spark.createDataFrame([("999.9",), ("8550",), (" ",), ("NA",), (None,)], "t string")
    row = P.describe(df).first()
    assert row.n == 4
    assert row.min_num == 999.9 and row.max_num == 8550.0
    assert row.max_text == "NA" and row.min_text == " "
    assert math.isclose(row.mean, (999.9 + 8550) / 2)


def test_segment_summary_gives_rows_for_empty_segments(spark):
    df = spark.createDataFrame([(10.0, "No")], "MonthlyCharges double, Churn string")
    rows = {r.Churn: r for r in P.describe_by_segment(df, ["MonthlyCharges"], "Churn", ["No", "Yes"]).collect()}
    assert rows["No"].n == 1 and rows["No"].stddev is None
    assert rows["Yes"].n == 0 and rows["Yes"].mean is None


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-01-31 23:30:00",)], "s string").select(
        F.to_timestamp("s").alias("t")
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        shifted = df.select(F.to_timestamp(F.lit("2026-02-01 08:30:00")).alias("t"))
        assert str(shifted.select(utc_date("t")).first()[0]) == "2026-01-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_domains_of_any_size(spark):
    from churnlens.operators import quality as Q

    domains = spark.range(150_000).selectExpr("'gender' AS column_name", "concat('v', id) AS value")
    df = spark.createDataFrame(
        [("a", "v149999"), ("b", " V7 "), ("c", "other"), ("d", None)], "customerID string, gender string")
    assert {tuple(r) for r in Q.offending_cells(df, domains).collect()} == {("b", "gender", " V7 "), ("c", "gender", "other")}
    valid, quarantined = Q.split_by_domain(df, domains)
    assert {r.customerID for r in valid.collect()} == {"a", "d"}
    assert {r.customerID for r in quarantined.collect()} == {"b", "c"}
    assert {tuple(r) for r in Q.standardize_categories(df, domains).collect()} == {
        ("a", "v149999"), ("b", "v7"), ("c", "other"), ("d", None)}


def test_a_line_break_is_not_part_of_a_number(spark):
    from churnlens.functions.text import decimal_or_null

    df = spark.createDataFrame([("12.5",), (" 12.5 ",), ("12.5\n",), ("12.5\r",)], "t string")
    assert [r.v and str(r.v) for r in df.select(decimal_or_null("t").alias("v")).collect()] == ["12.50", "12.50", None, None]


def test_jobs_ask_for_a_shared_folder():
    from types import SimpleNamespace

    import pytest

    from churnlens.session import checkpoint_root

    unset = SimpleNamespace(get=lambda key, default=None: default)
    session = SimpleNamespace(
        conf=unset, sparkContext=SimpleNamespace(getConf=lambda: unset, getCheckpointDir=lambda: None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)

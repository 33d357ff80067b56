"""Versions, the monthly base, price changes and survival on small tables worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens import schema as S
from churnlens.operators import history as H
from churnlens.operators.changes import merge_changes
from churnlens.plans import exploration as EX
from churnlens.plans import history, study
from churnlens.sources.tables import subscriber_changes, subscribers
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for


def at(day):
    return dt.datetime.fromisoformat(f"2026-{day}+00:00")


def record(**values):
    return [values.get(c) for c in S.RECORD_COLUMNS]


@pytest.fixture(scope="module")
def small(spark):
    """Made up: a and b start active, c has left, d arrives later."""
    start = [("a", "No", 10.0), ("a", None, 12.0), ("b", "No", 20.0), ("c", "Yes", 30.0)]
    base = spark.createDataFrame([[k, *record(Churn=c, MonthlyCharges=m, tenure=1)] for k, c, m in start], S.SUBSCRIBER_SCHEMA)
    feed = [
        (1, "a", "delete", "01-31T23:59:59", None, None),
        (2, "b", "update", "01-05T10:00:00", "Yes", 20.0),
        (3, "b", "update", "01-05T10:00:00", "No", 20.0),
        (4, "d", "insert", "03-01T00:00:00", "No", 40.0),
        (5, "b", "merge", "03-02T00:00:00", "Yes", 99.0),
        (6, "b", "delete", "04-02T00:00:00", None, None),
        (7, "b", "insert", "04-30T00:00:00", "No", 20.0),
        (8, "c", "update", "04-03T00:00:00", "Yes", 31.0),
        (9, "d", "update", "04-03T00:00:00", None, 40.0),
    ]
    rows = [[i, k, op, at(day), at("05-01T00:00:00"), *record(Churn=c, MonthlyCharges=m)] for i, k, op, day, c, m in feed]
    return base, spark.createDataFrame(rows + rows[:4], S.CHANGE_SCHEMA)


def test_versions(small):
    got = sorted(((r.customerID, r.change_id or 0, r.valid_from, r.valid_to) for r in H.record_versions(*small).select(
        "customerID", "change_id", "valid_from", "valid_to").collect()), key=str)
    def day(text):
        return at(text).replace(tzinfo=None)
    end = day("01-31T23:59:59")
    assert got == sorted([
        ("a", 0, None, end), ("a", 0, None, end), ("b", 0, None, day("01-05T10:00:00")), ("c", 0, None, day("04-03T00:00:00")),
        ("b", 2, day("01-05T10:00:00"), day("01-05T10:00:00")), ("b", 3, day("01-05T10:00:00"), day("04-02T00:00:00")),
        ("d", 4, day("03-01T00:00:00"), day("04-03T00:00:00")), ("b", 7, day("04-30T00:00:00"), None),
        ("c", 8, day("04-03T00:00:00"), None), ("d", 9, day("04-03T00:00:00"), None)], key=str)


def test_open_versions_are_the_merged_table(spark, odd_root):
    tables = subscribers(spark, odd_root), subscriber_changes(spark, odd_root)
    current = H.record_versions(*tables).where("valid_to IS NULL").select(S.SUBSCRIBER_COLUMNS)
    merged = merge_changes(*tables)
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0


def test_monthly_base(small):
    assert [tuple(r)[1:] for r in H.monthly_base(*small).orderBy("month").collect()] == [
        (2, 0, 1, 1, 0.5), (1, 0, 0, 1, 0.0), (1, 1, 0, 2, 0.0), (2, 0, 1, 1, 0.5)]
    assert H.monthly_base(small[0], small[1].limit(0)).count() == 0


def test_observations_show_only_what_was_known(small):
    got = H.monthly_observations(*small)
    assert sorted((r.month.month, r.customerID, r.MonthlyCharges, r.lost) for r in got.collect()) == [
        (1, "a", 10.0, True), (1, "b", 20.0, False), (2, "b", 20.0, False), (3, "b", 20.0, False),
        (4, "b", 20.0, False), (4, "d", 40.0, True)]


def test_observations_are_not_shuffled(small):
    plan = H.monthly_observations(*small)._jdf.queryExecution().executedPlan().toString()
    assert -1 < plan.index("Generate explode(sequence") < plan.index("Exchange")  # the last step comes first


def test_restatements(small):
    subscribers, changes = small
    # All changes arrived in May, after every month had ended.
    assert [tuple(r)[1:] for r in H.restated_base(*small).orderBy("month").collect()] == [
        (0, 1, 2, 1, 3), (0, 0, 2, 1, 0), (0, 0, 2, 2, 1), (0, 1, 2, 1, 4)]
    # A deletion of 31 January that arrives in February is missing from January's figures only.
    arrival = F.when(F.col("change_id") == 1, F.lit(at("02-02T00:00:00"))).otherwise(F.col("changed_at"))
    rows = H.restated_base(subscribers, changes.withColumn("ingested_at", arrival)).orderBy("month").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 1, 2, 1, 1), (0, 0, 1, 1, 0), (0, 0, 2, 2, 0), (1, 1, 1, 1, 0)]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_months_match_whole_states(spark, scale):
    root, con = data_dir(scale), duck_for(data_dir(scale))
    months = [str(r.month) for r in history.monthly_churn_report(spark, root).collect()]
    assert_same(history.write_monthly_observations(spark, root), con,
                " UNION ALL ".join(f"({history.monthly_observations_sql(m)})" for m in months))
    assert_same(history.churn_report_restatements(spark, root), con,
                " UNION ALL ".join(f"({history.restated_month_sql(m)})" for m in months))


def test_changed_charge(small):
    assert [r.customerID for r in H.changed_charge(*small).collect()] == ["c"]


def test_survival(spark):
    rows = spark.createDataFrame([(None, 1, "Yes"), (None, 2, "No"), (None, 3, "Yes"), ("x", 5, "No")],
                                 "Contract string, tenure int, Churn string")
    got = H.survival_curve(rows).orderBy("tenure").collect()
    assert [(r.n_at_risk, r.n_churned) for r in got] == [(3, 1), (2, 0), (1, 1), (1, 0)]
    assert [r.survival for r in got] == pytest.approx([2 / 3, 2 / 3, 0, 1])


def test_exports_give_the_crosstabs_of_their_rows(spark, small_root, tmp_path):
    crosstabs = study.explore_exports(spark, small_root, str(tmp_path / "run"))
    rows = spark.read.parquet(str(tmp_path / "run/ingested/rows"))
    rows.select(S.SUBSCRIBER_COLUMNS).write.parquet(str(tmp_path / "subscribers.parquet"))
    again = EX.study_crosstabs(spark, str(tmp_path))
    assert sorted(crosstabs.collect(), key=str) == sorted(again.collect(), key=str) != []
    assert spark.read.parquet(str(tmp_path / "run/defects")).count() == 1

"""Segments, associations, the export scan and the quarantines, on rows worked out by hand or counted anew."""

import pytest

from churnlens.operators import association as A
from churnlens.operators import modeling as M
from churnlens.plans import changes, exports, history, quality, study
from churnlens.plans import models as MD
from tests import brute
from tests.compare import assert_same, rows_of
from tests.conftest import data_dir


def test_association(spark):
    rows = [("x", "1", "k")] * 3 + [("x", "2", "k")] + [("y", "2", "k")] * 4 + [("y", None, None)]
    got = {(r.left_column, r.right_column): r for r in A.category_association(
        spark.createDataFrame(rows, "a string, b string, c string"), ["a", "b", "c"]).collect()}
    assert (got["a", "b"].n, got["a", "c"].n) == (8, 8)
    assert got["a", "b"].chi_square == pytest.approx(4.8) and got["a", "b"].cramers_v == pytest.approx(0.6 ** 0.5)
    assert got["a", "c"].chi_square is None and got["b", "c"].cramers_v is None
    empty = A.category_association(spark.createDataFrame([], "a string, b string"), ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("a", "b", 0, None, None)]


def test_segments(spark):
    rows = [("x", "1", "Yes")] * 3 + [("x", "2", "No")] * 3 + [("y", "1", "No")] * 3 + [("y", None, "Yes")]
    df = spark.createDataFrame(rows, "a string, b string, Churn string")
    got = {tuple(r)[:4]: (r.n, r.n_churned) for r in A.churn_segments(df, ["a", "b"], min_share=0.2, most=2).collect()}
    assert got == {("a", "x", None, None): (6, 3), ("b", "1", None, None): (6, 3), ("a", "x", "b", "1"): (3, 3)}
    assert A.churn_segments(df.limit(0), ["a", "b"]).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_export_scan_writes_every_data_line(spark, scale, tmp_path):
    schema = exports.write_export_scan(spark, data_dir(scale), str(tmp_path / "rows")).collect()
    written = spark.read.parquet(str(tmp_path / "rows"))
    assert written.columns == ["export_id", "line_no", *(r.column_name for r in schema)]
    lines = spark.read.parquet(f"{data_dir(scale)}/subscriber_exports.parquet").select("export_id", "line_no", "line")
    expected = {tuple(line[:2]) for line in brute.classify([tuple(r) for r in lines.collect()]) if "data" in line}
    assert {(r.export_id, r.line_no) for r in written.select("export_id", "line_no").collect()} == expected


def test_quarantines_hold_what_the_checks_report(spark, odd_root, odd_duck, tmp_path):
    cells = quality.check_categories(spark, odd_root, str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    assert_same(rows, odd_duck, quality.QUARANTINED_SUBSCRIBER_ROWS_SQL)
    assert {r[0] for r in rows_of(cells)} == {r[0] for r in rows_of(rows)} != set()
    problems = changes.check_changes(spark, odd_root, str(tmp_path / "changes"))
    assert_same(spark.read.parquet(str(tmp_path / "changes")), odd_duck, changes.QUARANTINED_CHANGES_SQL)
    assert_same(problems, odd_duck, changes.CHANGE_PROBLEMS_SQL)


def test_monthly_charge_comes_first_in_the_features(spark):
    rows = spark.createDataFrame([(20.5, 300.0)], "MonthlyCharges double, TotalCharges double")
    assert M.add_features(rows).first().features.toArray().tolist() == [20.5, 300.0]


def test_next_month_model_is_judged_on_the_latest_month(spark, root):
    rows = {r.model: r for r in MD.next_month_model(spark, root).collect()}
    last = history.monthly_churn_report(spark, root).orderBy("month").collect()[-1]
    assert set(rows) == {"next_month", "study"}
    assert len({(r.month, r.n_test, r.n_lost) for r in rows.values()}) == 1
    assert all(r.month == last.month and r.n_test > r.n_lost > 0 and 0 <= r.auc <= 1 for r in rows.values())


def test_study_beats_the_majority(spark):
    root = data_dir("sf0.1")
    accuracy = {r.accuracy for r in study.churn_study(spark, root).collect()}
    assert len(accuracy) == 1 and accuracy.pop() > MD.majority_baseline(spark, root).first().accuracy

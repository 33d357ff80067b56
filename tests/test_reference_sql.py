"""Each job with a SQL statement of its result matches that statement in DuckDB.

Run on the small tables and on the odd copy, which adds NULLs, repeated rows
and repeated keys to every table.
"""

import pytest

from churnlens.plans import changes as CH
from churnlens.plans import cleaning as CL
from churnlens.plans import exploration as EX
from churnlens.plans import history as HI
from churnlens.plans import models as MD
from churnlens.plans import quality as QU
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for

PAIRS = [
    (CL.count_single_space, CL.SINGLE_SPACE_COUNTS_SQL),
    (CL.total_blank_to_null, CL.TOTAL_BLANK_TO_NULL_SQL),
    (CL.count_missing_after_blank, CL.MISSING_AFTER_BLANK_SQL),
    (CL.rows_with_total, CL.ROWS_WITH_TOTAL_SQL),
    (CL.total_as_decimal, CL.TOTAL_AS_DECIMAL_ROWS_SQL),
    (CL.recoded_services, CL.RECODED_SERVICES_SQL),
    (CL.cleaned_subscribers, CL.CLEAN_SUBSCRIBERS_SQL),
    (CL.write_clean_subscribers, CL.CLEAN_SUBSCRIBERS_SQL),
    (CL.total_defects, CL.TOTAL_DEFECTS_SQL),
    (EX.count_rows, EX.ROW_COUNT_SQL),
    (EX.first_study_columns, EX.FIRST_STUDY_COLUMNS_SQL),
    (EX.churned_segment, EX.CHURNED_SEGMENT_SQL),
    (EX.label_counts, EX.LABEL_COUNTS_SQL),
    (EX.class_balance, EX.CLASS_BALANCE_SQL),
    (EX.service_tuples, EX.SERVICE_TUPLES_SQL),
    (EX.study_view_counts, EX.STUDY_VIEW_COUNTS_SQL),
    (EX.column_summaries, EX.COLUMN_SUMMARIES_SQL),
    (EX.total_repair_summary, EX.TOTAL_REPAIR_SUMMARY_SQL),
    (EX.charges_by_segment, EX.CHARGES_BY_SEGMENT_SQL),
    (EX.gender_churn_crosstab, EX.GENDER_CHURN_CROSSTAB_SQL),
    (EX.study_crosstabs, EX.STUDY_CROSSTABS_SQL),
    (EX.churn_rate_by_attribute, EX.CHURN_RATE_BY_ATTRIBUTE_SQL),
    (EX.churn_rate_by_tenure, EX.CHURN_RATE_BY_TENURE_SQL),
    (EX.service_bundle_churn, EX.SERVICE_BUNDLE_CHURN_SQL),
    (EX.study_correlations, EX.STUDY_CORRELATIONS_SQL),
    (EX.correlation_matrix, EX.CORRELATION_MATRIX_SQL),
    (EX.tenure_band_churn, EX.TENURE_BAND_CHURN_SQL),
    (EX.payment_billing_churn, EX.PAYMENT_BILLING_CHURN_SQL),
    (EX.charge_consistency, EX.CHARGE_CONSISTENCY_SQL),
    (EX.category_association, EX.CATEGORY_ASSOCIATION_SQL),
    (EX.churn_segments, EX.CHURN_SEGMENTS_SQL),
    (QU.data_quality_summary, QU.DATA_QUALITY_SUMMARY_SQL),
    (QU.category_value_counts, QU.CATEGORY_VALUE_COUNTS_SQL),
    (QU.offending_category_cells, QU.OFFENDING_CATEGORY_CELLS_SQL),
    (QU.standardized_categories, QU.STANDARDIZED_CATEGORIES_SQL),
    (QU.repeated_subscriber_ids, QU.REPEATED_SUBSCRIBER_IDS_SQL),
    (QU.distinct_subscriber_rows, QU.DISTINCT_SUBSCRIBER_ROWS_SQL),
    (QU.quarantined_subscriber_rows, QU.QUARANTINED_SUBSCRIBER_ROWS_SQL),
    (CH.distinct_changes, CH.DISTINCT_CHANGES_SQL),
    (CH.change_problems, CH.CHANGE_PROBLEMS_SQL),
    (CH.latest_change, CH.LATEST_CHANGE_SQL),
    (CH.merged_subscribers, CH.MERGED_SUBSCRIBERS_SQL),
    (CH.current_class_balance, CH.CURRENT_CLASS_BALANCE_SQL),
    (CH.monthly_churn_transitions, CH.MONTHLY_CHURN_TRANSITIONS_SQL),
    (CH.most_changed_subscribers, CH.MOST_CHANGED_SUBSCRIBERS_SQL),
    (CH.daily_change_counts, CH.DAILY_CHANGE_COUNTS_SQL),
    (CH.quarantined_changes, CH.QUARANTINED_CHANGES_SQL),
    (CH.write_merged_subscribers, CH.MERGED_SUBSCRIBERS_SQL),
    (HI.write_subscriber_history, HI.SUBSCRIBER_HISTORY_SQL),
    (HI.monthly_churn_report, HI.MONTHLY_CHURN_REPORT_SQL),
    (HI.plan_change_churn, HI.PLAN_CHANGE_CHURN_SQL),
    (HI.churn_survival_curve, HI.CHURN_SURVIVAL_CURVE_SQL),
    (MD.model_features, MD.MODEL_FEATURES_SQL),
    (MD.label_numbers, MD.LABEL_NUMBERS_SQL),
    (MD.train_test_split, MD.TRAIN_TEST_SPLIT_SQL),
    (MD.majority_baseline, MD.MAJORITY_BASELINE_SQL),
    (MD.split_class_balance, MD.SPLIT_CLASS_BALANCE_SQL),
    (MD.write_feature_table, MD.FEATURE_TABLE_SQL),
    (MD.predicted_churners, MD.PREDICTED_CHURNERS_SQL),
    (MD.rule_accuracy, MD.RULE_ACCURACY_SQL),
    (MD.rule_confusion, MD.RULE_CONFUSION_SQL),
    (MD.rule_metrics, MD.RULE_METRICS_SQL),
]



@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    path = data_dir(request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, folder, job, sql):
    path, con = folder
    assert_same(job(spark, path), con, sql, rel=1e-6)

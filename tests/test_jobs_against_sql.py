"""Each job with a SQL statement of its result is compared with DuckDB on small tables."""
import pytest

from attrition.plans import activity, drift, engagement, exploration, standin, text_vectors
from attrition.sources import ingest
from oracle import assert_same, run_sql

JOBS = [
    (exploration, "code_distribution"), (exploration, "contacted_members"),
    (exploration, "outreach_correlation"), (exploration, "churn_by_outreach"),
    (exploration, "outreach_ztest"), (exploration, "outreach_effect"),
    (exploration, "label_coverage"), (exploration, "window_violations"),
    (exploration, "duplicate_rows_audit"), (exploration, "class_counts"),
    (exploration, "class_weight"),
    (activity, "event_gaps"), (activity, "usage_gap_stats"), (activity, "visit_gap_stats"),
    (activity, "claim_code_counts"), (activity, "page_title_counts"), (activity, "visit_counts"),
    (activity, "distinct_texts"), (activity, "pool_embeddings"), (activity, "member_universe"),
    (activity, "member_roster"), (activity, "member_activity_features"),
    (activity, "unseen_test_categories"),
    (standin, "risk_rank"), (standin, "top_fraction_job"), (standin, "missed_positives"),
    (standin, "threshold_scores"), (standin, "roc_auc"), (standin, "classification_report"),
    (standin, "percent_grid"), (standin, "cost_curve"), (standin, "optimal_outreach"),
    (standin, "perfect_ranking_cost"), (standin, "precision_and_lift_at_k"),
    (standin, "publish_ranked_list"), (standin, "shuffle_rows"),
    (ingest, "ingest_member_tables"),
    (engagement, "outreach_response"), (engagement, "matched_outreach_effect"),
    (engagement, "seniority_and_recency_features"), (engagement, "priority_condition_report"),
    (engagement, "content_exposure_report"),
    (drift, "feature_drift"), (text_vectors, "refresh_text_vectors"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, sf_small, module, name):
    sql = getattr(module, name.replace("_job", "").upper() + "_SQL")
    assert_same(getattr(module, name)(spark, sf_small), run_sql(sf_small, sql))

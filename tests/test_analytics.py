"""Analytic queries against their reference SQL over the raw exports."""

from __future__ import annotations

import pytest

from sparkmart.plans import analytics as A
from tests.oracle import assert_matches_sql

CASES = [
    ("acceptance_rate_by_month", A.run_acceptance_rate_by_month, A.ACCEPTANCE_RATE_BY_MONTH_SQL),
    ("activity_by_weekday_hour", A.run_activity_by_weekday_hour, A.ACTIVITY_BY_WEEKDAY_HOUR_SQL),
    ("answer_count_reconciliation", A.run_answer_count_reconciliation, A.ANSWER_COUNT_RECONCILIATION_SQL),
    ("comment_count_reconciliation", A.run_comment_count_reconciliation, A.COMMENT_COUNT_RECONCILIATION_SQL),
    ("score_reconciliation", A.run_score_reconciliation, A.SCORE_RECONCILIATION_SQL),
    ("tag_usage_reconciliation", A.run_tag_usage_reconciliation, A.TAG_USAGE_RECONCILIATION_SQL),
    ("community_user_share_by_month", A.run_community_user_share_by_month, A.COMMUNITY_USER_SHARE_BY_MONTH_SQL),
    ("current_post_bodies", A.run_current_post_bodies, A.CURRENT_POST_BODIES_SQL),
    ("post_edit_activity", A.run_post_edit_activity, A.POST_EDIT_ACTIVITY_SQL),
    ("first_badge_grants", A.run_first_badge_grants, A.FIRST_BADGE_GRANTS_SQL),
    ("monthly_activity_summary", A.run_monthly_activity_summary, A.MONTHLY_ACTIVITY_SUMMARY_SQL),
    ("user_contribution_summary", A.run_user_contribution_summary, A.USER_CONTRIBUTION_SUMMARY_SQL),
    ("user_retention_cohorts", A.run_user_retention_cohorts, A.USER_RETENTION_COHORTS_SQL),
    ("tag_monthly_question_counts", A.run_tag_monthly_question_counts, A.TAG_MONTHLY_QUESTION_COUNTS_SQL),
    ("approx_top_tags_by_month", A.run_approx_top_tags_by_month, A.APPROX_TOP_TAGS_BY_MONTH_SQL),
    ("unanswered_questions_by_tag", A.run_unanswered_questions_by_tag, A.UNANSWERED_QUESTIONS_BY_TAG_SQL),
    ("answer_score_by_acceptance", A.run_answer_score_by_acceptance, A.ANSWER_SCORE_BY_ACCEPTANCE_SQL),
    ("tag_cooccurrence", A.run_tag_cooccurrence, A.TAG_COOCCURRENCE_SQL),
    ("top_answerers_per_tag", A.run_top_answerers_per_tag, A.TOP_ANSWERERS_PER_TAG_SQL),
    ("first_answer_lag_by_tag", A.run_first_answer_lag_by_tag, A.FIRST_ANSWER_LAG_BY_TAG_SQL),
    ("question_answer_milestones", A.run_question_answer_milestones, A.QUESTION_ANSWER_MILESTONES_SQL),
    ("utc_offsets", A.run_utc_offsets, A.UTC_OFFSETS_SQL),
    ("badge_grants_by_month", A.run_badge_grants_by_month, A.BADGE_GRANTS_BY_MONTH_SQL),
    ("closed_question_share_by_month", A.run_closed_question_share_by_month, A.CLOSED_QUESTION_SHARE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_on_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), sql, odd)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf_mid, name, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)


def test_exact_median_even_odd_and_hot_group(spark):
    from sparkmart.plans.analytics import exact_median

    # Made-up values: an even group, an odd group with repeats, and one large group.
    rows = [("a", 1.0), ("a", 4.0), ("a", 2.0), ("a", 10.0), ("b", 5.0), ("b", 5.0), ("b", 1.0)]
    rows += [("hot", float(i % 997)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: (r["__count"], r["m"]) for r in exact_median(df, "g", "v", "m").collect()}
    import statistics

    hot = [float(i % 997) for i in range(5000)]
    assert got == {"a": (4, 3.0), "b": (3, 5.0), "hot": (5000, statistics.median(hot))}

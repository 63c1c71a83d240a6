"""Results do not depend on the session time zone or on the number of shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from sparkmart.plans import analytics, clean


def _rows(df):
    # Instants compared as epoch seconds, so the session zone cannot colour them.
    cols = [F.unix_seconds(c.name).alias(c.name) if isinstance(c.dataType, TimestampType) else F.col(c.name)
            for c in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


JOBS = [
    clean.run_clean_posts, clean.run_clean_votes, clean.run_clean_posts_tags,
    analytics.run_monthly_activity_summary, analytics.run_activity_by_weekday_hour,
    analytics.run_user_retention_cohorts, analytics.run_question_answer_milestones,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_session_zone_does_not_matter(spark, sf_small, job):
    base = _rows(job(spark, sf_small))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Bangkok", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _rows(job(spark, sf_small)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("job", JOBS + [analytics.run_first_answer_lag_by_tag, clean.run_clean_badges], ids=lambda j: j.__name__)
def test_partition_count_does_not_matter(spark, sf_small, job):
    base = _rows(job(spark, sf_small))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert _rows(job(spark, sf_small)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)

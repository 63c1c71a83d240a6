"""Empty raw exports give the declared schemas with only literal and unknown-member rows."""

from __future__ import annotations

import pytest

from sparkmart.plans import analytics, clean, warehouse
from sparkmart.plans.specs import CLEAN_SPECS, WAREHOUSE_SPECS
from sparkmart.sources.raw import RAW_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


LITERAL = {"post_types": 2, "vote_types": 4, "post_link_types": 2, "post_history_types": 22}


@pytest.mark.parametrize("table", list(CLEAN_SPECS))
def test_clean_tables(spark, empty_dir, table):
    df = getattr(clean, f"clean_{table}")(spark) if table in LITERAL else getattr(clean, f"run_clean_{table}")(spark, empty_dir)
    assert df.columns == CLEAN_SPECS[table].columns
    assert df.count() == LITERAL.get(table, 0)


EXPECTED_WAREHOUSE = {
    "date_dim": 1, "month_dim": 1, "time_dim": 1441, "user_demographic_dim": 48, "user_dim": 1, "post_dim": 0,
    "tag_dim": 0, "question_post_tag_bridge": 0, "user_activity_type_dim": 6, "user_activities_fact": 0,
    "monthly_activities_fact": 0, "question_post_life_cycle_fact": 0,
}


FIXED = ("time_dim", "user_demographic_dim", "user_activity_type_dim")


@pytest.mark.parametrize("table", list(WAREHOUSE_SPECS))
def test_warehouse_tables(spark, empty_dir, table):
    df = getattr(warehouse, table)(spark) if table in FIXED else getattr(warehouse, f"run_{table}")(spark, empty_dir)
    assert df.columns == WAREHOUSE_SPECS[table].columns
    assert df.count() == EXPECTED_WAREHOUSE[table]


@pytest.mark.parametrize("name", sorted(n for n in dir(analytics) if n.startswith("run_")))
def test_analytics(spark, empty_dir, name):
    df = getattr(analytics, name)(spark, empty_dir)
    expected = 168 if name == "run_activity_by_weekday_hour" else 0
    assert df.count() == expected


def test_graph_jobs(spark, empty_dir):
    from sparkmart.plans import graphs

    assert graphs.run_duplicate_question_clusters(spark, empty_dir).count() == 0
    assert graphs.run_post_link_rank(spark, empty_dir).count() == 0

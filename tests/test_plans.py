"""Physical plans: no Python UDFs, no cartesian or nested-loop joins, no unpartitioned
windows, and code filters pushed into the Parquet scan."""

from __future__ import annotations

import pytest

from sparkmart.operators import integrity
from sparkmart.plans import analytics, clean, graphs, loads, warehouse
from sparkmart.sources.raw import RawTables

JOBS = {
    **{n: getattr(clean, n) for n in dir(clean) if n.startswith("run_clean_")},
    **{n: getattr(analytics, n) for n in dir(analytics) if n.startswith("run_")},
    **{n: getattr(warehouse, n) for n in dir(warehouse) if n.startswith("run_")},
    "run_check_primary_keys": loads.run_check_primary_keys,
    "run_check_foreign_keys": loads.run_check_foreign_keys,
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"
    for line in plan.split("\n"):
        if "Window [" in line and "windowspecdefinition" in line:
            # Window [functions], [partition keys], [order]: a missing middle list means
            # every row would meet in one task.
            assert line.count("], [") >= 2, f"{name} has an unpartitioned window: {line.strip()}"


def test_code_filters_reach_the_scan(spark, sf_small):
    plan = _plan(clean.run_clean_posts(spark, sf_small))
    assert "PushedFilters: [In(PostTypeId, [1,2])]" in plan or "In(PostTypeId, [1,2])" in plan
    tags_plan = _plan(clean.run_clean_posts_tags(spark, sf_small))
    assert "In(PostHistoryTypeId, [3,6])" in tags_plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(analytics.run_community_user_share_by_month(spark, sf_small))
    assert "ReadSchema: struct<Id:bigint,CreationDate:timestamp_ntz,UserId:bigint>" in plan


def test_texts_are_not_shuffled_to_check_keys(spark, sf_small, large_tables):
    raw = RawTables(spark, sf_small)
    assert "hashpartitioning" not in _plan(loads.published_clean_layer(raw)["posts"])
    assert "hashpartitioning" not in _plan(clean.build_clean_layer(raw, whole_rows=True)["comments"])


def test_one_pass_lists_the_keys_that_break_a_rule(spark, sf_small, monkeypatch):
    plans = []
    monkeypatch.setattr(integrity, "settled_keys", lambda keys: plans.append(_plan(keys)) or keys)
    loads.published_clean_layer(RawTables(spark, sf_small))["users"]
    assert [plan.count("FileScan parquet") for plan in plans] == [1]


def test_graph_jobs_checkpoint_instead_of_growing(spark, sf_small):
    # The iterative jobs return a result whose plan starts from checkpointed data.
    plan = _plan(graphs.run_duplicate_question_clusters(spark, sf_small))
    assert "Scan ExistingRDD" in plan or "LogicalRDD" in plan or "InMemoryTableScan" in plan

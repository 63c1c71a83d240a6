"""Checked loads when raw tables are empty, and graph jobs on long chains."""

from __future__ import annotations

import pytest

from sparkmart.operators.graph import connected_components
from sparkmart.plans import loads, maintenance

RAW = ("users", "posts", "posthistory", "votes", "comments", "badges", "postlinks", "tags")


def _raw_with_empty(spark, source, folder, empty):
    for name in RAW:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.limit(0) if name in empty else table).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("empty", [("postlinks",), RAW], ids=["one empty", "all empty"])
def test_loads_survive_empty_tables(spark, sf_small, scratch, empty):
    raw = _raw_with_empty(spark, sf_small, f"{scratch}/raw", empty)
    summary = {r["table_name"]: r for r in loads.load_clean_layer(spark, raw, f"{scratch}/clean").collect()}
    assert len(summary) == 15 and summary["post_links"]["published_rows"] == 0
    held = sum(r["quarantined_rows"] for r in summary.values())
    assert sum(r["row_count"] for r in loads.quarantine_report(spark, f"{scratch}/clean").collect()) == held
    written = maintenance.load_warehouse(spark, loads.published_layer(spark, f"{scratch}/clean"), f"{scratch}/warehouse")
    assert written.count() == 12


def test_long_chain_is_one_component(spark):
    chain = [(0, 1000), *((i, i - 1) for i in range(1000, 1, -1)), (5000, 5001), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b")
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 1001), (5000, 2)}

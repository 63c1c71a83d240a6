"""JDBC round trips through embedded Derby, versioned publishing, and maintenance jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.plans import clean, maintenance
from sparkmart.plans.analytics import raw_activities
from sparkmart.sources.raw import RAW_TABLES, RawTables
from sparkmart.sources.store import VersionedStore, new_run_id
from tests.oracle import duck


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_store_hides_uncommitted_runs(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    first = new_run_id()
    store.write("t", spark.range(3), first)
    store.commit(first, ["t"])
    second = new_run_id()
    store.write("t", spark.range(10), second)
    assert store.read("t").count() == 3
    store.commit(second, ["t"])
    assert store.read("t").count() == 10


def test_replicate_and_profile(spark, sf_small, tmp_path):
    counts = {r["table_name"]: r["row_count"] for r in maintenance.replicate_raw_tables(spark, sf_small, str(tmp_path)).collect()}
    raw = RawTables(spark, sf_small)
    assert counts == {t: raw[t].count() for t in RAW_TABLES}
    again = maintenance.replicate_raw_tables(spark, sf_small, str(tmp_path))
    assert sorted(again.collect()) == sorted(maintenance.replicate_raw_tables(spark, sf_small, str(tmp_path)).collect())
    prof = {(r["table_name"], r["column_name"]): r for r in maintenance.validate_raw_exports(spark, sf_small).collect()}
    want = duck("SELECT count(*) AS n, count(*) - count(Text) AS nulls, count(DISTINCT Text) AS d FROM posthistory", sf_small).iloc[0]
    got = prof[("posthistory", "Text")]
    assert (got["row_count"], got["null_count"], got["distinct_count"]) == (want["n"], want["nulls"], want["d"])
    ids = duck("SELECT count(*) AS k FROM (SELECT Id FROM posthistory GROUP BY Id HAVING count(*) > 1)", sf_small).iloc[0]["k"]
    assert prof[("posthistory", "Id")]["repeated_ids"] == ids


def test_upsert_is_idempotent_and_equals_full_build(spark, sf_small, tmp_path):
    raw = RawTables(spark, sf_small)["posts"]
    cut = F.lit(dt.datetime(2012, 1, 1)).cast("timestamp_ntz")
    store = VersionedStore(spark, str(tmp_path))
    run = new_run_id()
    store.write("posts", clean.clean_posts(raw.where(F.col("CreaionDate") < cut)), run)
    store.commit(run, ["posts"])
    batch = raw.where((F.col("CreaionDate") >= cut) | (F.col("LasActivityDate") >= cut) | F.col("CreaionDate").isNull())
    once = _rows(maintenance.upsert_clean_posts(spark, str(tmp_path), batch))
    twice = _rows(maintenance.upsert_clean_posts(spark, str(tmp_path), batch))
    assert once == twice == _rows(clean.clean_posts(raw))


def test_monthly_increment_ignores_repeated_batch(spark, sf_small, tmp_path):
    acts = raw_activities(RawTables(spark, sf_small))
    cut = F.lit(dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc))
    counts = maintenance.MonthlyActivityCounts(spark, str(tmp_path))
    assert counts.apply("a", acts.where(F.col("activity_time") < cut))
    assert counts.apply("b", acts.where(F.col("activity_time") >= cut))
    assert not counts.apply("b", acts.where(F.col("activity_time") >= cut))
    assert _rows(counts.current()) == _rows(maintenance.MonthlyActivityCounts.count(acts))


def test_create_warehouse_tables_lists_declared_columns(spark, tmp_path):
    rows = maintenance.create_warehouse_tables(spark, str(tmp_path)).collect()
    assert len({r["table_name"] for r in rows}) == 12
    q = [r for r in rows if r["table_name"] == "date_dim" and r["column_name"] == "quarter"]
    assert q and q[0]["nullable"] is False
    assert VersionedStore(spark, str(tmp_path)).read("user_dim").count() == 0

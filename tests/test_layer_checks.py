"""Layer checks against their SQL restatement, and quarantine invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmart.plans import loads
from sparkmart.session import new_work_path
from tests.oracle import assert_matches_sql

CASES = [
    ("check_not_null", loads.run_check_not_null, loads.CHECK_NOT_NULL_SQL),
    ("check_domains", loads.run_check_domains, loads.CHECK_DOMAINS_SQL),
    ("check_foreign_keys", loads.run_check_foreign_keys, loads.CHECK_FOREIGN_KEYS_SQL),
    ("check_primary_keys", loads.run_check_primary_keys, loads.CHECK_PRIMARY_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_layer_check_matches_sql(spark, sf_mid, name, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_layer_check_on_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), sql, odd)


def test_load_publishes_clean_rows_and_reports_quarantine(spark, data_root):
    raw = f"{data_root}/odd"
    target = new_work_path(spark, "test-clean")
    counts = {r["table_name"]: r for r in loads.load_clean_layer(spark, raw, target).collect()}
    report = loads.quarantine_report(spark, target).collect()
    by_table: dict[str, int] = {}
    for r in report:
        by_table[r["table_name"]] = by_table.get(r["table_name"], 0) + r["row_count"]
    for name, r in counts.items():
        assert r["quarantined_rows"] == by_table.get(name, 0)
    layer = loads.published_layer(spark, target)
    # A published layer breaks no rule.
    assert loads.check_primary_keys(layer).count() == 0
    assert loads.check_not_null(layer).count() == 0
    assert loads.check_domains(layer).count() == 0
    assert loads.check_foreign_keys(layer).count() == 0
    for name, r in counts.items():
        assert layer[name].count() == r["published_rows"]


def test_rerun_after_stop_equals_one_load(spark, sf_small):
    target = new_work_path(spark, "test-rerun")
    seen = []

    class Stop(RuntimeError):
        pass

    def stop(name):
        seen.append(name)
        if len(seen) == 4:
            raise Stop()

    first = loads.load_clean_layer(spark, sf_small, target)
    before = {n: df.collect() for n, df in loads.published_layer(spark, target).items()}
    with pytest.raises(Stop):
        loads.load_clean_layer(spark, sf_small, target, on_table_published=stop)
    # The stopped run left the published layer exactly as it was.
    after_stop = {n: df.collect() for n, df in loads.published_layer(spark, target).items()}
    assert {n: sorted(map(tuple, v)) for n, v in before.items()} == {n: sorted(map(tuple, v)) for n, v in after_stop.items()}
    second = loads.load_clean_layer(spark, sf_small, target)
    assert sorted(first.collect()) == sorted(second.collect())
    q = loads.quarantine_report(spark, target).agg(F.sum("row_count")).first()[0] or 0
    assert q == sum(r["quarantined_rows"] for r in second.collect())

"""The checked load, the quarantine report, profiling and fixed dimensions against SQL."""

from __future__ import annotations

import pytest

from sparkmart.plans import loads, maintenance
from sparkmart.plans import warehouse as W
from sparkmart.session import new_work_path
from tests.oracle import assert_matches_sql

CASES = [
    ("load_clean_layer", loads.run_load_clean_layer, loads.LOAD_CLEAN_LAYER_SQL),
    ("quarantine_clean_layer", loads.run_quarantine_clean_layer, loads.QUARANTINE_CLEAN_LAYER_SQL),
    ("date_dim", W.run_date_dim, W.DATE_DIM_SQL),
    ("month_dim", W.run_month_dim, W.MONTH_DIM_SQL),
    ("time_dim", lambda spark, _: W.time_dim(spark), W.TIME_DIM_SQL),
    ("user_demographic_dim", lambda spark, _: W.user_demographic_dim(spark), W.USER_DEMOGRAPHIC_DIM_SQL),
    ("user_activity_type_dim", lambda spark, _: W.user_activity_type_dim(spark), W.USER_ACTIVITY_TYPE_DIM_SQL),
    ("validate_raw_exports", lambda s, d: maintenance.validate_raw_exports(s, d), maintenance.VALIDATE_RAW_EXPORTS_SQL),
    ("replicate_raw_tables", maintenance.run_replicate_raw_tables, maintenance.REPLICATE_RAW_TABLES_SQL),
    ("create_warehouse_tables", lambda spark, _: maintenance.create_warehouse_tables(spark, new_work_path(spark, "warehouse")), maintenance.CREATE_WAREHOUSE_TABLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), sql, odd)


def test_load_matches_sql_at_small_scale(spark, sf_small):
    assert_matches_sql(loads.load_clean_layer(spark, sf_small, new_work_path(spark, "t")), loads.LOAD_CLEAN_LAYER_SQL, sf_small)

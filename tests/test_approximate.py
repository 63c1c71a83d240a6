"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from sparkmart.plans import analytics as A
from tests.oracle import duck

EXACT_ACTIVE_USERS = """
SELECT month, count(DISTINCT u) AS n FROM (
  SELECT strftime(CreaionDate, '%Y-%m') AS month, OwnerUserId AS u FROM posts WHERE OwnerUserId IS NOT NULL AND CreaionDate IS NOT NULL
  UNION ALL SELECT strftime(CreationDate, '%Y-%m'), UserId FROM comments WHERE UserId IS NOT NULL AND CreationDate IS NOT NULL
  UNION ALL SELECT strftime(CreationDate, '%Y-%m'), UserId FROM votes WHERE UserId IS NOT NULL AND CreationDate IS NOT NULL
) GROUP BY 1
"""

EXACT_LAGS = """
WITH fa AS (
  SELECT ParentId, min(date_trunc('second', CreaionDate)) AS t FROM posts
  WHERE PostTypeId = 2 AND CreaionDate IS NOT NULL GROUP BY 1
)
SELECT strftime(q.CreaionDate, '%Y-%m') AS month,
       (epoch(fa.t) - epoch(date_trunc('second', q.CreaionDate))) / 60.0 AS lag
FROM posts q JOIN fa ON fa.ParentId = q.Id WHERE q.PostTypeId = 1 AND q.CreaionDate IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_users_within_five_percent(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exact = {r.month: r.n for r in duck(EXACT_ACTIVE_USERS, d).itertuples()}
    got = {r["month"]: r["active_users"] for r in A.run_approx_distinct_active_users_by_month(spark, d).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_quantiles_within_rank_error(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    lags = duck(EXACT_LAGS, d)
    got = {r["month"]: r for r in A.run_approx_answer_lag_quantiles(spark, d).collect()}
    assert set(got) == set(lags["month"])
    for month, grp in lags.groupby("month"):
        values = sorted(grp["lag"])
        n = len(values)
        assert got[month]["answered"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 1e-9 <= got[month][col] <= values[hi - 1] + 1e-9


def test_top_tags_report_every_clear_leader(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = duck(A.TAG_MONTHLY_QUESTION_COUNTS_SQL, d)
    got = A.run_approx_top_tags_by_month(spark, d).collect()
    by_month: dict[str, dict[str, int]] = {}
    for r in got:
        by_month.setdefault(r["month"], {})[r["tag_name"]] = r["questions"]
    questions = duck(
        "SELECT strftime(CreaionDate, '%Y-%m') AS month, count(*) AS n FROM posts "
        "WHERE PostTypeId = 1 AND CreaionDate IS NOT NULL GROUP BY 1", d
    )
    totals = dict(zip(questions["month"], questions["n"]))
    for month, grp in exact.groupby("month"):
        counts = sorted(grp["questions"], reverse=True)
        tenth = counts[min(9, len(counts) - 1)]
        reported = by_month.get(month, {})
        assert len(reported) <= 10
        for tag, n in zip(grp["tag_name"], grp["questions"]):
            if n > tenth + 0.02 * totals[month]:
                assert tag in reported
            if tag in reported:
                assert abs(reported[tag] - n) <= 0.01 * totals[month]

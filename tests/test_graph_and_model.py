"""Graph operators against brute force; the model against held-out questions."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from sparkmart.operators.graph import connected_components, pagerank
from sparkmart.plans import model
from sparkmart.plans.graphs import run_post_link_rank
from sparkmart.sources.raw import RawTables


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_match_union_find(spark):
    # Made-up edges: a long chain, a cycle, a self-link, a NULL end and a repeat.
    edges = [(i, i + 1) for i in range(20, 40)] + [(5, 6), (6, 7), (7, 5), (9, 9), (None, 3), (5, 6), (100, 50)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    want = {k: v for k, v in _components_brute(edges).items() if k != 9}
    assert got == want


def _pagerank_brute(edges, d=0.85, tol=1e-12):
    e = sorted({(u, v) for u, v in edges if u != v})
    nodes = sorted({x for uv in edges for x in uv})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _ in e:
        out[idx[u]] += 1
    r = np.full(n, 1.0 / n)
    while True:
        new = np.full(n, (1 - d) / n + d * r[out == 0].sum() / n)
        for u, v in e:
            new[idx[v]] += d * r[idx[u]] / out[idx[u]]
        if np.abs(new - r).max() <= tol:
            return dict(zip(nodes, new))
        r = new


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1), (2, 3), (6, 7), (8, 8)]
    df = spark.createDataFrame(edges, "u long, v long")
    from pyspark.sql import functions as F

    ends = df.select(F.col("u").alias("n")).unionByName(df.select(F.col("v").alias("n")))
    got = {r["node"]: r["rank"] for r in pagerank(df, "u", "v", nodes=ends).collect()}
    want = _pagerank_brute(edges)
    # Post 8 only links to itself: it is still a node, one without out-edges.
    assert 8 in got
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_post_link_rank_on_real_links(spark, sf_mid):
    got = {r["post_id"]: r["rank"] for r in run_post_link_rank(spark, sf_mid).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-8


def test_model_beats_chance_on_later_questions(spark, sf_mid):
    raw = RawTables(spark, sf_mid)
    scored = model.predict_accepted_answer(raw)
    labels = model.question_features(raw).select("post_id", "label")
    joined = scored.join(labels, "post_id")
    assert scored.count() == joined.count()
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)
    assert auc >= 0.60

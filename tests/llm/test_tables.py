"""Chat formatting, vector search, language identification and token totals on made-up rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from sparkmart.llm.chat_format import escape, format_conversations, formatted_digests, learned_texts, parse, unescape
from sparkmart.llm.language_id import identify
from sparkmart.llm.token_rollup import TokenRollup
from sparkmart.llm.vector_search import nearest
from sparkmart.session import new_work_path
from sparkmart.sources.store import VersionedStore


def test_chat_texts_come_back(spark):
    # Chat turns made up for the test, some with the template's own control strings in them.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\s> [INST]<s"), (1, 3, "assistant", "中é</s>"),
        (2, 0, None, None), (2, 0, None, None), (3, None, "assistant", ""), (None, 1, "user", "x" * 50_000),
    ]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for row in format_conversations(table, vocabulary).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row["conv_id"]]
        assert parse(row["formatted"]) == own
        starts, ends, mask = (np.array(row[c]) for c in ("token_starts", "token_ends", "loss_mask"))
        assert learned_texts(row["formatted"], starts, ends, mask.astype(bool)) == [t for r, t in own if r == "assistant" and t]
    assert formatted_digests(table, vocabulary).count() == 4
    assert formatted_digests(table.limit(0), vocabulary).count() == 0
    assert unescape(escape("<s><\\\\s>[\\INST]")) == "<s><\\\\s>[\\INST]"


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:900] = vectors[7]  # a crowd of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, []), (5250, [1.0])]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    units, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    lists = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in range(0, 3000, 50)}
    for query, near in lists.items():
        score = np.round(units @ units[query], 12)
        score[query] = -2
        hits += len(set(np.lexsort((np.arange(3000), -score))[:5].tolist()) & set(near))
    assert {r["query_id"] for r in found} == set(lists) and hits >= 0.9 * 5 * len(lists)
    assert lists[150] == [7, 100, 101, 102, 103]
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    twice = nearest(few.union(few.where("vec_id = 0")), "vec_id = 0").orderBy("rank").collect()
    assert [r["rank"] for r in twice] == [1, 2] and {r["vec_id"] for r in twice} == {1, 2}
    assert nearest(few, "vec_id = 0").count() == 2 and nearest(few.limit(0), "true").count() == 0


def test_queries_are_not_broadcast_by_the_driver(spark):
    rows = spark.range(500).selectExpr("id AS vec_id", "transform(sequence(1, 8), i -> sin(id * i + i)) AS embedding")
    found = nearest(rows, "vec_id % 50 = 0")
    assert found.count() == 50
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_language_of_pages(spark):
    words = {"en": "the wind and the sea were with that thing", "de": "der wind und die see waren nicht mit dem schiff"}
    docs = spark.createDataFrame([(w, lang) for lang, w in words.items() for _ in range(6)] + [(None, None)], "text string, lang string")
    page = lambda i, host, lang, text: (i, f"https://{host}/{i}", f'<html lang="{lang}"><body><p>{text}</p></body></html>')
    pages = [page(i, "a.example.com", "en", words["en"]) for i in range(8)] + [page(i, "b.example.org", "de", words["de"]) for i in range(10, 18)]
    pages += [page(20, "a.example.com", "xx", ""), page(21, "new.example.org", "", ""), page(22, "b.example.org", "en", words["de"]), (23, None, None)]
    found = {r["page_id"]: r["lang"] for r in identify(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert len(found) == len(pages)
    assert all(found[i] == "en" for i in [*range(8), 20]) and all(found[i] == "de" for i in [*range(10, 18), 21, 22])
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert identify(table, docs.limit(0)).where("lang is null").count() == len(pages) and identify(table.limit(0), docs).count() == 0


def test_token_totals_by_changes(spark):
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    rollup = TokenRollup(spark, new_work_path(spark, "totals"))
    assert rollup.totals().count() == 0
    first = spark.createDataFrame([("a", "en", "t", None, 5), ("a", "en", "t", None, 7), (None, None, "t", None, 1), ("b", "en", "t", None, 3)], schema)
    assert rollup.apply("one", first) and not rollup.apply("one", first)
    assert rollup.apply("two", spark.createDataFrame([("a", "en", "t", 5, 6), ("a", "en", "t", 7, None), ("b", "en", "t", 3, None), ("c", "", "t", None, None)], schema))
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "t", 1, 6), (None, None, "t", 1, 1)}
    assert rollup.apply("empty", first.limit(0)) and rollup.totals().agg(F.sum("tokens")).first()[0] == 7


def test_overlapping_token_batches_both_count(spark, monkeypatch):
    folder = new_work_path(spark, "totals")
    rows = spark.createDataFrame([("a", "en", "t", None, 5)], "source string, lang string, tokenizer string, old_tokens long, new_tokens long")
    commit, waiting = VersionedStore.commit, [lambda: TokenRollup(spark, folder).apply("faster", rows)]

    def slow(self, *args, **options):
        if waiting:
            waiting.pop()()
        return commit(self, *args, **options)

    monkeypatch.setattr(VersionedStore, "commit", slow)
    rollup = TokenRollup(spark, folder)
    assert rollup.apply("slower", rows) and not rollup.apply("faster", rows)
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "t", 2, 10)]

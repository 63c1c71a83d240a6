"""Periodic runs, benchmark passages and phrases against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sparkmart.llm import periodic_runs as runs_job
from sparkmart.llm import phrase_mining
from sparkmart.llm.decontamination import leak_report, remove_leaks
from sparkmart.llm.periodic_runs import periodic_runs, run_digests
from sparkmart.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, runs string, words string, spans string, n string"


def _brute_runs(words):
    """(start, length, period) of every maximal stretch with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((s, e - s, p) for (s, e), p in found.items())


def _loops(rng):
    """Words from a small vocabulary, often with a repeated part."""
    words = [rng.choice("a b c d e f".split()[: rng.choice([1, 2, 3, 6])]) for _ in range(rng.randrange(50))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = rng.randrange(1, (len(words) - start) // 4 + 2)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words * rng.choice([1, 1, 2, 5])


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [" ".join(_loops(rng)) for _ in range(300)]
    texts += [None, "", " \n\t ", "x " * 20_000, "é\x0b中 " * 9, "A a " * 8, "one two\n" * 12]
    rows = [(i, t, ("en", "und", None)[i % 3], "other", None, None, "n") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "b b b b b b b", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_runs_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(runs_job, "BLOCK_WORDS", 500)
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "lang", "words", "spans", "n", "runs", "collapsed_text"]
    got = Counter((r.doc_id, tuple(tuple(x) for x in r.runs), r.collapsed_text) for r in found.collect())
    expected = Counter()
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = _brute_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        expected[row.doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
    assert got == expected


def test_run_digests_pick_most_periods(spark):
    rows = [(1, "a b " * 5 + "x " + "c " * 7 + "y " + "d " * 7), (2, "no run here"), (3, None)]
    got = {r.doc_id: r for r in run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (3, 11, 7, 1, 7000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == got[2].runs_sha256
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


ITEM = "Which of these rivers, then, flows through nine old towns before the sea?"
ITEMS = [(7, ITEM), (10, ITEM.upper()), (3, "short item"), (4, "?!"), (5, None), (None, "nameless text")]


@pytest.fixture(scope="module")
def leaky(spark):
    texts = [
        f"Before. {ITEM} After.", "flows through nine old towns before the sea", "a SHORT item, and a short-item again", "nothing here", None, "",
        "this is nameless text", "Which of these rivers then flows through nine old towns " * 3, "éshort item short item", "of these " * 9000,
    ]
    rows = [(i, t, None, "r", "w", "s", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (0, "other text of the same id", None, None, None, None, None), (None, "short item", None, None, None, None, None)], SCHEMA)


def test_leaks_equal_brute_force(spark, leaky):
    ensure_checkpoint_dir(spark)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {tuple(w[i : i + min(10, len(w))]) for _, t in ITEMS if (w := split(t)) for i in range(max(1, len(w) - 9))}
    expected = Counter()
    for row in leaky.collect():
        words = split(row.text)
        hit = {j for w in windows for i in range(len(words) - len(w) + 1) if tuple(words[i : i + len(w)]) == w for j in range(i, i + len(w))}
        expected[row.doc_id, len(words), len(hit), bool(hit)] += 1
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    report = leak_report(leaky, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in report) == expected
    assert {r.doc_id: r.n_items for r in report if r.n_hit > 10 and r.doc_id == 0} == {0: 2}
    assert not any(r.contaminated for r in leak_report(leaky, items.limit(0)).collect())


def test_leaks_go_from_text_or_with_it(spark, leaky):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    cleaned = remove_leaks(leaky, items)
    assert cleaned.columns == leaky.columns and cleaned.count() == leaky.count()
    by_id = {r.doc_id: r.text for r in cleaned.where("doc_id > 0 or text like 'Before%'").collect()}
    assert by_id[0] == "Before. After."
    assert by_id[2] == "a and a again"
    assert by_id[3] == "nothing here" and by_id[4] is None
    assert sorted(r.doc_id for r in remove_leaks(leaky, items, whole_documents=True).collect()) == [0, 1, 3, 4, 5, 9]


def test_phrases_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "BLOCK_BYTES", 2000)
    rng = random.Random(8)
    vocabulary = "New york is the big city of Many many people".split() + ["é中", "x.y", "a\tb", "stop!"]
    texts = [" ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", " "]) for _ in range(rng.randrange(120))) for _ in range(90)]
    texts += [None, "", "New York New York " * 40, "\n.\n", texts[0], texts[0]]
    rows = [(i, t, ("en", "und", None, "rare")[i % 4 if i < 80 else i % 3], None, "w", "s", "n") for i, t in enumerate(texts)]
    counts, sizes = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    scored = {}
    for (lang, phrase), a in counts.items():
        longer = [n for (other, p), n in counts.items() if other == lang and len(phrase) == 2 and len(p) == 3 and phrase in (p[:2], p[1:]) and n >= 10]
        if a >= 10 and len(phrase) > 1 and not any(100 * n >= 50 * a for n in longer):
            parts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            l, r = min(parts, key=lambda p: 10**6 * a * a // (p[0] * p[1]))
            scored.setdefault(lang, []).append((-(10**6 * a * a // (l * r)), -a, " ".join(phrase), l, r))
    expected = {(lang, rank, p, -a, l, r, sizes[lang], -s) for lang, found in scored.items() for rank, (s, a, p, l, r) in enumerate(sorted(found)[:20], 1)}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert {tuple(r) for r in phrase_mining.top_phrases(docs, top=20).collect()} == expected
    assert phrase_mining.top_phrases(docs.limit(0)).count() == 0


def test_a_sparse_part_of_the_table_of_counts_is_sent_small():
    tally = phrase_mining._tally(np.array([1, 1, 2], dtype=np.uint64))
    (sums,) = phrase_mining._summed(iter([tally, tally]))
    (total,) = sums.column("total").to_pylist()
    assert len(total) < 1000 and max(zlib.decompress(total)) == 6

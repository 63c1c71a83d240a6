"""Document operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmart.llm import sentencepiece_codec
from sparkmart.llm.ngram_jaccard import keep_one_of_each, near_duplicate_classes
from sparkmart.llm.passage_dedup import remove_repeated_passages, repeated_passages, similar_spans
from sparkmart.llm.quality_rules import judge, keep_good
from sparkmart.llm.sentencepiece_codec import AgendaEncoder, encode_texts
from sparkmart.llm.shingles import distinct, shingle_lists
from sparkmart.llm.source_mixing import mix_sources, mixed_documents, word_count
from sparkmart.llm.token_sequences import Shard, read_documents, write_sequences
from sparkmart.session import new_work_path

SCHEMA = "doc_id long, text string, source string, size string, n_words string"
WORDS = [f"{a}{b}" for a in "the of land sea wind".split() for b in ("", "er", "ing", "s", "est", "ly")]


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ".", ","]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Prose, near and exact copies, a quoted passage, repeated rows, and null, empty and long texts."""
    passage = _prose(1, 60)
    texts = [_prose(s, 200) for s in range(10, 22)]
    texts += [texts[0], texts[0].upper(), texts[1].replace("sea", "SEA!", 2), texts[2] + " end", f"{texts[3]}\n{passage}", f"{passage} {texts[4]}"]
    texts += [None, "", " \n\t", "one", "One", "é\x0b中 \x85x", "a b c d e f", "x " * 3000, _prose(5, 30_000), "line one\n" * 80]
    made = [(i, t, f"s{i % 3}" if i % 7 else None, "other", None) for i, t in enumerate(texts)]
    return [*made, made[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, rows, nothing):
    found = {r["doc_id"]: r for r in judge(docs).collect()}
    for doc_id, text, *_ in rows:
        words = _words(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert keep_good(docs).columns == docs.columns
    assert keep_good(nothing).count() == judge(nothing).count() == 0


def _sets(rows):
    fold = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    split = {i: _words(fold(t)) for i, t, *_ in rows}
    return {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in split.items()}


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    sets = _sets(rows)
    lead = {i: i for i in sets}
    for _ in sets:
        for a, left in sets.items():
            for b, right in sets.items():
                if a < b and left and 100 * len(left & right) >= 75 * len(left | right):
                    lead[a] = lead[b] = min(lead[a], lead[b])
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), lead[i]) for i, s in sets.items()}
    assert {r["doc_id"] for r in keep_one_of_each(docs).collect()} == {i for i in lead if lead[i] == i}
    assert near_duplicate_classes(nothing).count() == 0


def test_near_duplicates_in_a_large_group(spark):
    """Many near copies of one text, some linked only through others, next to texts that quote a passage."""
    rng, base, passage = random.Random(3), _prose(7, 120).split(), _prose(8, 60)
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        rows.append((i, " ".join(words)))
    rows += [(i, f"{passage} {_prose(i, 40)}") for i in range(150, 260)]
    sets, lead = _sets(rows), {i: i for i, _ in rows}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if lead[a] != lead[b]:
                lead[a] = lead[b] = min(lead[a], lead[b])
                changed = True
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == lead


def test_repeated_passages(docs, rows, nothing):
    found = {(r["doc_id"], r["first_id"]) for r in repeated_passages(docs).collect()}
    assert {(12, 0), (13, 0), (17, 16)} <= found
    assert not {a for a, _ in found} & set(range(12))
    cut = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    # Of documents made up of earlier texts nothing is left; a new passage stays in its first document.
    assert not {12, 17} & set(cut) and cut[16] == rows[16][1][len(rows[3][1]) + 1 :]
    assert cut[18] is None and remove_repeated_passages(docs).columns == docs.columns
    assert repeated_passages(nothing).count() == remove_repeated_passages(nothing).count() == 0


def test_changed_passages_that_earlier_documents_quote(spark):
    """Sixty words with one of them changed are found, whatever parts of them earlier documents have."""
    rng, rows, asked = random.Random(4), [], {}
    for case, parts in enumerate(([], [(0, 45)], [(0, 30), (30, 60)])):
        for number in range(60):
            passage = [f"p{case}x{number}x{i}" for i in range(60)]
            changed = [*passage]
            changed[rng.randrange(60)] = "other"
            for words in [*(passage[a:b] for a, b in parts), passage, changed]:
                own = [[f"o{len(rows)}x{side}x{i}" for i in range(70)] for side in range(2)]
                rows.append((len(rows), " ".join([*own[0], *words, *own[1]])))
            asked[len(rows) - 1] = case
    found = {r["doc_id"] for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # A passage whose first 45 words were quoted before is near enough to that quote itself.
    assert found <= set(asked) | {doc_id - 1 for doc_id, case in asked.items() if case == 1}
    assert min(Counter(asked[doc_id] for doc_id in found & set(asked)).values()) >= 54


@pytest.mark.parametrize("length", [50, 55, 60, 70, 300])
def test_passages_with_a_changed_word(length):
    """One word of a passage is changed, at every position, between texts of their own."""
    passage, before, after = ([f"{name}{i}" for i in range(n)] for name, n in (("p", length), ("b", 80), ("a", 80)))
    changed = [" ".join([*before, *passage[:at], "other", *passage[at + 1 :], *after]) for at in range(length)]
    stretch, *texts = shingle_lists(pa.array([" ".join(passage), *changed]))
    for at, shingles in enumerate(texts):
        # Fewer than five words between the change and the edge of the passage make up no shingle.
        start, end = at + 1 if at < 5 else 0, at if at >= length - 5 else length
        assert similar_spans(shingles, stretch) == [(80 + start, 80 + end)]


def test_short_quotes_are_no_passages():
    quote, own = [f"q{i}" for i in range(43)], [f"o{i}" for i in range(140)]
    earlier, quoting, both = own[:60] + quote, own[60:100] + quote + own[100:], own[:60] + own[100:140] + quote[:10]
    stretch, quoting, both = shingle_lists(pa.array([" ".join(words) for words in (earlier, quoting, both)]))
    assert similar_spans(quoting, stretch) == []
    assert similar_spans(both, stretch) == [(0, 60)]


def test_passages_that_earlier_documents_quote_in_part(spark):
    """Earlier documents have either half of a passage, which is too short to count; later ones have all of it."""
    texts = []
    for n in range(60):
        passage = [f"p{n}x{i}" for i in range(60)]
        for part in (passage[:30], passage[30:], passage, passage):
            own = [f"o{len(texts)}x{i}" for i in range(80)]
            texts.append(" ".join([*own[:40], *part, *own[40:]]))
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(4 * n + 3, 4 * n + 2, 40, 100) for n in range(60)]


def test_mix_meets_targets(docs, nothing):
    mixed = mix_sources(docs, word_count()).select("row.source", "row.doc_id", "size", "source_size", "target", "copies").collect()
    totals = {r["source"]: (r["source_size"], r["target"]) for r in mixed}
    assert sum(t for _, t in totals.values()) == pytest.approx(1.5 * sum(s for s, _ in totals.values()))
    assert all(t <= 2 * s for s, t in totals.values()) and max(r["copies"] for r in mixed) <= 2
    again = mix_sources(docs.repartition(5), word_count()).select("row.doc_id", "copies").collect()
    assert sorted((r["doc_id"], r["copies"]) for r in mixed) == sorted(map(tuple, again))
    assert mixed_documents(docs).count() == sum(r["copies"] for r in mixed)
    assert mix_sources(nothing, word_count()).count() == 0


def test_mix_with_base_rates(spark):
    """Documents with a higher base rate keep it in proportion, up to the cap."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 2).alias("source"), (F.col("id") % 50 + 1).alias("w"))
    mixed = mix_sources(docs, F.col("w"), weights=(3, 1), growth=0.8, base=F.when(F.col("doc_id") % 4 < 2, 0.5).otherwise(1.0))
    sums = mixed.groupBy("row.source").agg(F.first("target"), F.sum(F.col("copies") * F.col("size"))).collect()
    assert all(taken == pytest.approx(target, rel=0.01) for _, target, taken in sums)


def test_sentencepiece_round_trip(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in encode_texts(docs, path).collect():
        ids = np.frombuffer(row["piece_ids"], dtype="<u4").tolist()
        assert ids == model.encode(row["text"] or "", add_bos=True, add_eos=True) and row["piece_text"] == model.decode(ids)
    assert encode_texts(nothing, path).count() == 0


def test_idle_encoder_gives_up_its_memory(monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "MEMO_SECONDS", 0.05)
    agenda = AgendaEncoder(sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    with agenda.remembering():
        ids = agenda.encode_checked(["sea  wind\nland sea"])
        assert agenda._first and agenda._later
    agenda._rest.join()
    assert not agenda._first and not agenda._later
    with agenda.remembering():
        assert agenda.encode_checked(["sea  wind\nland sea"]) == ids


def test_token_sequences_round_trip(spark, docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, folder = Tokenizer.from_file(path), new_work_path(spark, "sequences")
    index = write_sequences(docs, path, folder, end_id=2)
    texts = {i: t or "" for i, t, *_ in rows}
    read = read_documents(index, folder).orderBy("shard", "shard_start").collect()
    assert [r["doc_id"] for r in read] == sorted(i for i, *_ in rows)
    for row in read:
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == [*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2]
    shard = Shard(f"{folder}/{read[0]['file']}")
    ids, mask = shard.sequence(len(shard) - 1)
    assert len(ids) == len(mask) == 2048 and mask.sum() == sum(r["n_tokens"] for r in read if r["file"] == read[0]["file"]) % 2048
    assert write_sequences(nothing, path, new_work_path(spark, "none"), end_id=2).count() == 0


def test_shingles_ignore_the_block_they_are_in():
    texts = [_prose(i, 40) for i in range(5)] + ["", None, "a  b", "A b"]
    together = [distinct(s).tolist() for s in shingle_lists(pa.array(texts))]
    assert together == [distinct(next(shingle_lists(pa.array([t], pa.string())))).tolist() for t in texts]
    assert together[-1] == together[-2] and together[5] == together[6] == []

"""Near-duplicate passages across documents, found by compact windows.

The word shingles of a text are hashed by a few independent functions.  Under one function, all
stretches of text whose smallest hash is the same shingle form a compact window: the shingle
with everything around it up to smaller hashes on either side.  Only windows that can hold a
passage of the least length are kept, about two per passage length and function.

Two similar passages share the smallest shingle under most functions, so their windows meet on
it.  Each document is matched with the first that has the shingle, and with the last before
itself, so a passage that thousands quote costs thousands of rows, not pairs of them.  Matches of
one pair of documents under enough functions bound a stretch of the earlier document, and the
shingles of that stretch verify the passage in the other.

The first document with a shingle may have only a part of the passage, too short to count; the
last one before it then often has the whole.  Where text with shared shingles is left over, whole
passages of the least length are matched too, each with the first document that has all of it.  So
an exact repeat is found, unless its smallest shingle also occurs earlier in the same document,
within a passage found there.  A passage with changed words is missed if documents that quote only
parts of it come both before its first copy and between the two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.shingles import mix, shingle_lists
from sparkmart.llm.tables import checked_broadcast, read_table, schema_with
from sparkmart.session import ensure_checkpoint_dir

WIDTH = 5
#: Words that a repeated passage has at least.
PASSAGE_WORDS = 50
PERCENT = 75
FUNCTIONS = 4
#: Functions under which two passages must share their smallest shingle.
ENOUGH = 2
#: Documents with the same shingle among which each one's last before it is looked for.
HOLDERS = 1000
#: Stretches to verify begin and end at multiples of this, so that many documents share them.
GRID = 64

SHORTEST = PASSAGE_WORDS - WIDTH + 1
#: Shingles that two passages of the least length or more share at least, if the Jaccard similarity
#: of their shingles is PERCENT: 2 * SHORTEST * PERCENT / (100 + PERCENT), rounded up.
FEWEST_SHARED = -(-2 * SHORTEST * PERCENT // (100 + PERCENT))
#: About so many shingles are handled at a time, with whole texts.
BLOCK = 1 << 17
_SEEDS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64))
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_within(hashes: np.ndarray, width: int = SHORTEST) -> np.ndarray:
    """The smallest hash of every ``width`` in a row."""
    done = 1
    while 2 * done <= width:
        hashes, done = np.minimum(hashes[:-done], hashes[done:]), 2 * done
    return np.minimum(hashes[: len(hashes) - width + done], hashes[width - done :])


def _blocks(ids: list[int], shingle_lists: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_id, place in its text, hash) of the shingles of many texts at a time, without texts too short for a passage."""
    held, size = [], 0
    for number, (doc_id, shingles) in enumerate(zip(ids, shingle_lists), 1):
        if len(shingles) >= SHORTEST:
            held.append((doc_id, shingles))
            size += len(shingles)
        if held and (size >= BLOCK or number == len(ids)):
            sizes = [len(shingles) for _, shingles in held]
            starts = np.cumsum([0, *sizes[:-1]])
            places = np.arange(size) - np.repeat(starts, sizes)
            yield np.repeat(np.array([doc_id for doc_id, _ in held], dtype=np.int64), sizes), places, np.concatenate([s for _, s in held])
            held, size = [], 0


def compact_windows(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(smallest hash, first, last) of each window, by the stretches of the least length with that smallest hash.

    ``first`` and ``last`` are where these stretches begin in ``hashes``.  Where a text begins, ``places`` starts at 0 again.
    """
    smallest = smallest_within(hashes)
    begins = np.flatnonzero(places[SHORTEST - 1 :] >= SHORTEST - 1)
    smallest = smallest[begins]
    new = np.flatnonzero((smallest[1:] != smallest[:-1]) | (begins[1:] != begins[:-1] + 1)) + 1
    first = np.concatenate([[0], new])
    return smallest[first], begins[first], begins[np.append(new, len(begins)) - 1]


def _once(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Where each document has each key first: a text that repeats itself needs to meet others only once."""
    return np.unique(keys ^ mix(ids.view(np.uint64)), return_index=True)[1]


def _packed(low: np.ndarray, high: np.ndarray, functions: int) -> np.ndarray:
    """Where a window begins and ends (30 bits each) and the bits of its functions, as one number for the shuffle."""
    return low << 34 | high << FUNCTIONS | functions


def _low(place: str) -> Column:
    return F.shiftrightunsigned(place, 34)


def _high(place: str) -> Column:
    return F.shiftrightunsigned(place, FUNCTIONS).bitwiseAND(F.lit((1 << 30) - 1))


def _windows(docs: DataFrame) -> DataFrame:
    """(key, doc_id, place): the part of each window that a shortest passage can reach, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, places, shingles in _blocks(batch.column(0).to_pylist(), shingle_lists(batch.column(1), WIDTH)):
                for number, seed in enumerate(_SEEDS):
                    keys, first, last = compact_windows(mix(shingles ^ seed), places)
                    once = _once(keys, ids[first])
                    keys, first, last = keys[once], first[once], last[once]
                    columns = [keys.view(np.int64), ids[first], _packed(places[first], places[last] + SHORTEST, 1 << number)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "doc_id", "place"])

    return docs.select("doc_id", "text").mapInArrow(run, "key long, doc_id long, place long")


def _exact_passages(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Like _windows, with a key for every whole passage of the least length that may still be repeated.

    A repeated passage has its smallest shingles in common with another document, whatever the
    function, so only passages whose keys are all among the ``shared`` ones are taken.
    """
    keys = shared.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    texts = docs.join(checked_broadcast(keys), "doc_id").select("doc_id", "text", "keys")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.unique(batch.column(2).flatten().to_numpy()).view(np.uint64)
            known.sort()
            for ids, places, shingles in _blocks(batch.column(0).to_pylist(), shingle_lists(batch.column(1), WIDTH)):
                kept = np.full(len(shingles) + 1, FUNCTIONS)
                for seed in _SEEDS:
                    smallest, first, last = compact_windows(mix(shingles ^ seed), places)
                    found = known[np.minimum(np.searchsorted(known, smallest), len(known) - 1)] == smallest
                    steps = np.zeros(len(shingles) + 1, dtype=np.int64)
                    steps[first[found]] += 1
                    steps[last[found] + 1] -= 1
                    kept -= np.cumsum(steps)
                begins = np.flatnonzero(kept == 0)
                # Shingles overlap, so their sum tells passages apart without regard to order.
                sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(shingles)])
                passages = sums[begins + SHORTEST] - sums[begins]
                once = _once(passages, ids[begins])
                passages, begins = passages[once], begins[once]
                columns = [passages.view(np.int64), ids[begins], _packed(places[begins], places[begins] + SHORTEST, (1 << FUNCTIONS) - 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "doc_id", "place"])

    return texts.mapInArrow(run, "key long, doc_id long, place long")


def _held_by_several(keyed: DataFrame) -> DataFrame:
    """The rows whose key several documents have, with its first document and the number of its rows."""
    known = keyed.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("holders"))
    return keyed.join(known.where("first_id < last_id").drop("last_id"), "key").checkpoint()


def _with_first(held: DataFrame) -> DataFrame:
    """(doc_id, place, first_id, first_place): each row beside the first document with its key."""
    firsts = held.where("doc_id = first_id").groupBy("key").agg(F.min("place").alias("first_place"))
    return held.join(firsts, "key").select("doc_id", "place", "first_id", "first_place")


def _with_last_before(held: DataFrame) -> DataFrame:
    """Like _with_first, for the last document before each row's own; the rows of a very common key are dealt into parts."""
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("holders") / HOLDERS))
    order = Window.partitionBy("key", part).orderBy("doc_id")
    return held.select("doc_id", "place", F.lag("doc_id").over(order).alias("first_id"), F.lag("place").over(order).alias("first_place"))


def _stretches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the wanted stretches (first_id, low, high) of the documents."""
    spans = wanted.groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    texts = docs.select("doc_id", "text").join(checked_broadcast(spans), "doc_id").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                out = [
                    (doc_id, span["low"], span["high"], shingles[span["low"] : span["high"]].view(np.int64))
                    for doc_id, spans, shingles in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist(), shingle_lists(rows.column(1), WIDTH))
                    for span in spans
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["first_id", "low", "high", "stretch"])

    return texts.mapInArrow(run, "first_id long, low long, high long, stretch array<long>")


def _short_ranges(at: np.ndarray) -> list[tuple[int, int]]:
    """Ranges with just enough of the shared shingles at ``at``, each as long as its start allows.

    They begin and end with a shared shingle and have fewer than twice FEWEST_SHARED of them.  A
    longer range with the asked share has a half with that share, so none is overlooked, and text
    of a document's own is not taken in for the sake of a long passage beside it.
    """
    if len(at) < FEWEST_SHARED:
        return []
    counts = np.arange(FEWEST_SHARED, 2 * FEWEST_SHARED)
    beyond = np.full(2 * FEWEST_SHARED, at[-1] + 200 * FEWEST_SHARED // PERCENT)  # too far for any start
    ends = np.lib.stride_tricks.sliding_window_view(np.concatenate([at, beyond])[FEWEST_SHARED - 1 :], len(counts))[: len(at)]
    fits = PERCENT * (ends - at[:, None] + 1) <= 100 * counts
    starts = np.flatnonzero(fits.any(axis=1))
    longest = len(counts) - 1 - fits[starts, ::-1].argmax(axis=1)
    return list(zip(at[starts].tolist(), (ends[starts, longest] + 1).tolist()))


def similar_spans(shingles: np.ndarray, stretch: np.ndarray) -> list[tuple[int, int]]:
    """Word spans of passages whose shingles are, but for a quarter at most, the stretch's.

    A changed word at the edge of a passage can't be told from the text around it, so a span
    begins and ends with words that are shared.
    """
    known = np.sort(stretch)
    places = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    shared = known[places] == shingles
    found = _short_ranges(np.flatnonzero(shared))
    # With these gains, a range that can't be extended at a profit has the asked share throughout.
    gains = np.concatenate([[0], np.cumsum(np.where(shared, 100 - PERCENT, -PERCENT))])
    ranges = [(0, len(shingles))]
    while ranges:
        left, right = ranges.pop()
        if right - left < SHORTEST:
            continue
        part = gains[left : right + 1]
        rise = part - np.minimum.accumulate(part)
        end = int(rise.argmax())
        if not rise[end]:
            continue
        start = end - int(part[: end + 1][::-1].argmin())
        if end - start >= SHORTEST:
            found.append((left + start, left + end))
        ranges += [(left, left + start), (left + end, right)]
    spans: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end + WIDTH - 1))
        else:
            spans.append((start, end + WIDTH - 1))
    return spans


def _verify(matched: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                out = [
                    (doc_id, first_id, start, end)
                    for doc_id, first_id, stretch, shingles in zip(
                        rows.column(0).to_pylist(), rows.column(1).to_pylist(), rows.column(3), shingle_lists(rows.column(2), WIDTH)
                    )
                    for start, end in similar_spans(shingles, stretch.values.to_numpy().view(np.uint64))
                ]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["doc_id", "first_id", "start_word", "end_word"])

    return matched.select("doc_id", "first_id", "text", "stretch").mapInArrow(
        run, "doc_id long, first_id long, start_word long, end_word long"
    )


def _verified(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """(doc_id, first_id, start_word, end_word): the passages of documents that are matched under enough functions."""
    matched = (
        matches.where("doc_id > first_id")
        .groupBy("doc_id", "first_id")
        .agg(
            F.bit_count(F.bit_or(F.col("place").bitwiseAND(F.lit((1 << FUNCTIONS) - 1)))).alias("functions"),
            (F.floor(F.min(_low("first_place")) / GRID) * GRID).alias("low"),
            (F.ceil(F.max(_high("first_place")) / GRID) * GRID).alias("high"),
        )
        .where(F.col("functions") >= ENOUGH)
        .drop("functions")
        .checkpoint()
    )
    stretches = _stretches(docs, matched.select("first_id", "low", "high").distinct())
    texts = docs.join(checked_broadcast(matched.select("doc_id").distinct()), "doc_id")
    return _verify(matched.join(stretches, ["first_id", "low", "high"]).join(texts, "doc_id"))


def _still_open(windows: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, key) of the windows whose key may stand for a repeat that was not found.

    That takes a document, other than the first with the key, whose window reaches beyond the
    passages found in it.
    """
    spans = found.select(F.col("doc_id").alias("of"), "start_word", "end_word").distinct()
    within = (F.col("doc_id") == F.col("of")) & (_low("place") >= F.col("start_word")) & (_high("place") + WIDTH - 1 <= F.col("end_word"))
    keys = windows.where("doc_id > first_id").join(spans, within, "left_anti").select("key").distinct()
    return windows.select("doc_id", "key").join(checked_broadcast(keys), "key")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first_id, start_word, end_word): passages that an earlier document has too.

    Words are counted from 0 and ``end_word`` is the word behind the passage.  ``first_id`` is the
    smallest id found of a document with a passage like it.
    Null and short texts have no passages.  Ids identify documents: rows with a null id take no
    part, and rows that repeat an id are read as one document.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    windows = _held_by_several(_windows(docs))
    similar = _verified(docs, _with_first(windows).union(_with_last_before(windows))).checkpoint()
    exact = _held_by_several(_exact_passages(docs, _still_open(windows, similar)))
    found = similar.union(_verified(docs, _with_first(exact)))
    return found.groupBy("doc_id", "start_word", "end_word").agg(F.min("first_id").alias("first_id")).select("doc_id", "first_id", "start_word", "end_word")


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in the spans and the white space behind them."""
    starts = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    kept, upto = [], 0
    for start, end in sorted(spans):
        if end > upto:
            kept.append(text[starts[upto] if upto else 0 : starts[max(start, upto)]])
            upto = end
    return "".join([*kept, text[starts[upto] :]])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every passage left only in its first document.

    Texts lose the repeated passages, and ``n_chars``, where there is such a column, is counted
    anew for them.  A document that consisted of nothing else goes.
    """
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("__spans")
    )
    names, at = docs.columns, docs.columns.index("text")
    marked = docs.join(spans, F.col("doc_id") == F.col("__id"), "left").drop("__id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                without_words(text, [(s["start_word"], s["end_word"]) for s in spans]) if spans and text else text
                for text, spans in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist())
            ]
            columns = [*batch.columns[:at], pa.array(texts, batch.column(at).type), *batch.columns[at + 1 : -1]]
            cut = pa.array([spans is not None for spans in batch.column(len(names)).to_pylist()], pa.bool_())
            yield pa.RecordBatch.from_arrays([*columns, cut], names=[*names, "__cut"])

    cut = marked.mapInArrow(run, schema_with(docs, "__cut boolean"))
    if "n_chars" in names:
        cut = cut.withColumn("n_chars", F.when(F.col("__cut"), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.where(~F.col("__cut") | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("__cut")


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of the documents that repeats one of an earlier document."""
    return repeated_passages(read_table(spark, sf_dir, "documents"))

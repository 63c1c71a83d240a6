"""Stretches of text that repeat a few words over and over, found on a grammar of the text.

A run is a stretch of consecutive words in which words that are ``period`` apart are identical,
that no neighbouring word extends, and that is at least four periods and six words long.

Every text is compressed by Re-Pair: pairs of neighbouring symbols that occur twice or more are
replaced by a new symbol, most frequent pairs first, until no pair repeats.  Each round replaces
all pairs that are more frequent than the pairs they overlap, in many texts at once.  The runs
that cross the inner boundary of a symbol are looked for once, at its first occurrence, and then
carried over to all places that derive from the symbol.  Any run crosses the boundary of the
smallest symbol that holds it, or else one between two symbols of the compressed text, so the
longest of the overlapping finds are the runs of the text.
"""

from __future__ import annotations

import itertools
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.shingles import mix
from sparkmart.llm.tables import schema_with

#: A run has at least so many periods and so many words.
PERIODS = 4
LEAST_WORDS = 6
#: Texts are compressed together in blocks of about so many words; a longer text is a block of its own.
BLOCK_WORDS = 50_000
#: Places compared at a time when one phrase recurs in very many places.
PLACES = 1_000_000

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _starts_of_groups(ordered: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins in an array that isn't empty."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _compress(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Replace repeated pairs until none is left.

    Returns where the symbols of the compressed text start, with the end of the text, and for
    every round the new symbols that are long enough to hold a run: the offset of their inner
    boundary, their length, all their places in the text, and where each symbol's places begin.
    """
    symbols, at = symbols.copy(), np.arange(len(symbols) + 1)
    fresh = int(symbols.max(initial=0)) + 1
    open_pairs = np.ones(len(symbols), dtype=bool)
    open_pairs[-1:] = False
    rounds = []
    while True:
        left = np.flatnonzero(open_pairs)
        equal = symbols[left] == symbols[left + 1]
        if equal.any():
            # In a stretch of one symbol, only every second pair can be replaced.
            first = np.zeros(len(symbols), dtype=np.int64)
            begins = _starts_of_groups(symbols)
            first[begins] = begins
            left = left[~equal | ((left - np.maximum.accumulate(first)[left]) % 2 == 0)]
        if not len(left):
            return at, rounds
        pairs, kind, counts = np.unique(symbols[left] << 32 | symbols[left + 1], return_inverse=True, return_counts=True)
        if counts.max() < 2:
            return at, rounds
        # More frequent pairs come first; a hash decides between equals, so that few neighbours wait for each other.
        rank = np.empty(len(pairs), dtype=np.int64)
        rank[np.lexsort((mix(pairs.view(np.uint64)), counts))] = np.arange(1, len(pairs) + 1)
        rank[counts < 2] = 0
        weight = np.zeros(len(symbols) + 1, dtype=np.int64)
        weight[left] = own = rank[kind]
        open_pairs[left[own == 0]] = False
        chosen = (own > weight[left - 1]) & (own > weight[left + 1])
        chosen &= (np.bincount(kind[chosen], minlength=len(pairs)) > 1)[kind]
        order = np.argsort(kind[chosen], kind="stable")
        places, kinds = left[chosen][order], kind[chosen][order]
        groups = _starts_of_groups(kinds)
        some = places[groups]
        length = at[some + 2] - at[some]
        if length.max() >= LEAST_WORDS:
            rounds.append((at[some + 1] - at[some], length, at[places], groups))
        symbols[places] = fresh + np.repeat(np.arange(len(groups)), np.diff(np.append(groups, len(places))))
        fresh += len(groups)
        open_pairs[places] = True
        open_pairs[places[places > 0] - 1] = True
        keep = np.ones(len(symbols) + 1, dtype=bool)
        keep[places + 1] = False
        at, symbols, open_pairs = at[keep], symbols[keep[:-1]], open_pairs[keep[:-1]]
        open_pairs[-1] = False


def _equal_ahead(words: np.ndarray, i: int, period: int, stop: int) -> int:
    """The first place from ``i`` on, ``stop`` at the latest, whose word differs from the one a period later."""
    size = 32
    while i < stop:
        end = min(i + size, stop)
        differ = words[i:end] != words[i + period : end + period]
        k = int(differ.argmax())
        if differ[k]:
            return i + k
        i, size = end, size * 4
    return stop


class _Places:
    """Where each window of four words recurs, and whether two stretches are equal."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        hashes = mix(words.astype(np.uint64) + np.uint64(1))
        powers = np.full(self.size + 1, 0x9E3779B97F4A7C15, dtype=np.uint64)
        powers[:1] = 1
        self.powers = np.cumprod(powers)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * self.powers[:-1])])
        windows = np.arange(self.size, dtype=np.uint64)  # the last three have no window and recur nowhere
        if self.size >= 4:
            four = hashes[:-3]
            for k in range(1, 4):
                four = mix(four) ^ hashes[k : self.size - 3 + k]
            windows[: self.size - 3] = mix(four)
        self.order = np.argsort(windows, kind="stable")
        group = np.cumsum(np.concatenate([[0], np.diff(windows[self.order]) != 0]))
        self.keys = group * (self.size + 1) + self.order
        self.group = np.empty(self.size, dtype=np.int64)
        self.group[self.order] = group
        self.recurs = (np.bincount(group) > 1)[self.group]

    def twice(self, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the ``period`` words from ``start`` on are followed by the same words again."""
        sums, middle = self.sums, start + period
        return (sums[middle] - sums[start]) * self.powers[period] == sums[middle + period] - sums[middle]

    def recurrences(self, window: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, place) for every place from ``low`` to ``high`` with the same four words as ``window``, in blocks."""
        base = self.group[window] * (self.size + 1)
        first = np.searchsorted(self.keys, base + np.maximum(low, 0))
        many = np.maximum(np.searchsorted(self.keys, base + np.minimum(high, self.size - 1), side="right") - first, 0)
        rows = np.flatnonzero(many)
        ends = np.cumsum(many[rows])
        start = 0
        while start < len(rows):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PLACES, side="right")))
            some = rows[start:end]
            row = np.repeat(some, many[some])
            within = np.arange(len(row)) - np.repeat(np.cumsum(many[some]) - many[some], many[some])
            yield row, self.order[first[row] + within]
            start = end


def _crossing(words: np.ndarray, places: _Places, middle: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(row, start, end, period) of the runs within ``low`` to ``high`` that hold the words before and after ``middle``.

    At least two of a run's periods lie on one side of the boundary.  So the words around the
    boundary recur one period away on that side, and the periods next to it are equal.
    """
    found = []
    for side in (1, -1):
        room = (high - middle if side > 0 else middle - low) // 2
        tried = []
        for period in (1, 2):
            row = np.flatnonzero(room >= period)
            row = row[words[middle[row]] == words[middle[row] + period * side]]
            tried.append((row, np.full(len(row), period)))
        # Longer periods: a window of four words, two or more of them on the side looked at, recurs.
        row = np.flatnonzero(room >= 3)
        row = row[places.recurs[middle[row] - (1 if side > 0 else 3)]]
        window = middle[row] - (1 if side > 0 else 3)
        near, far = window + 3 * side, window + room[row] * side
        for some, place in places.recurrences(window, np.minimum(near, far), np.maximum(near, far)):
            tried.append((row[some], np.abs(place - window[some])))
        passed = []
        for row, period in tried:
            twice = places.twice(middle[row] if side > 0 else middle[row] - 2 * period, period)
            passed.append((row[twice], period[twice]))
        rows, periods = (np.concatenate(c) for c in zip(*passed))
        order = np.lexsort((periods, rows))
        rows, periods = rows[order].tolist(), periods[order].tolist()
        k = 0
        while k < len(rows):
            row, period = rows[k], periods[k]
            b, lo, hi = int(middle[row]), int(low[row]), int(high[row])
            inside = b if side > 0 else b - period - 1
            end = _equal_ahead(words, inside, period, hi - period) + period
            # Backwards, the same comparison on the reversed text.
            back = len(words) - inside - period
            start = len(words) - period - _equal_ahead(words[::-1], back, period, len(words) - lo - period)
            if start < b < end and end - start >= max(LEAST_WORDS, PERIODS * period):
                found.append((row, start, end, period))
                # Multiples of the period that fit into the run on this side tell nothing new.
                reach = (end - b if side > 0 else b - start) // 2
                k = max(k, bisect_right(periods, reach, k, bisect_right(rows, row, k)) - 1)
            k += 1
    return found


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start and period.

    ``words`` holds the texts one after the other, each word as a number of its own text;
    ``bounds`` says where the texts begin, and where the last one ends.
    """
    if not len(words):
        return np.zeros((0, 3), dtype=np.int64)
    at, rounds = _compress(words)
    places = _Places(words)
    pieces = []
    for inner, length, where, groups in rounds:
        first = where[groups]
        ends = np.append(groups, len(where))
        for row, start, end, period in _crossing(words, places, first + inner, first, first + length):
            moved = where[ends[row] : ends[row + 1]] - first[row]
            pieces.append(np.stack([moved + start, moved + end, np.full(len(moved), period)], axis=1))
    middle = at[1:-1]
    text = np.searchsorted(bounds, middle, side="right")
    inner = bounds[text - 1] < middle
    middle, text = middle[inner], text[inner]
    top = _crossing(words, places, middle, bounds[text - 1], bounds[text])
    pieces.append(np.array([r[1:] for r in top], dtype=np.int64).reshape(-1, 3))
    runs = np.concatenate(pieces)
    if not len(runs):
        return runs
    # Of the finds with one period, those inside a longer one are parts of it.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 1] + runs[:, 2] * (len(words) + 1))
    runs = runs[np.concatenate([[True], reach[1:] > reach[:-1]])]
    # A stretch found with several periods has the smallest of them.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, in blocks of texts."""
    block, size = [], 0
    for text in texts.cast(pa.large_binary()).to_pylist():
        block.append((text or b"").split())  # splits at space, tab, line feed, vertical tab, form feed, carriage return
        size += len(block[-1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _block_runs(block: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repetitions."""
    fresh = itertools.count()
    numbers = []
    for words in block:
        own = defaultdict(fresh.__next__)
        numbers.append(np.fromiter(map(own.__getitem__, words), dtype=np.int64, count=len(words)))
    bounds = np.concatenate([[0], np.cumsum([len(n) for n in numbers])]).astype(np.int64)
    runs = find_runs(np.concatenate(numbers), bounds)
    # Empty texts share their start with the next text; no run belongs to them.
    text = np.searchsorted(bounds, runs[:, 0], side="right") - 1
    offsets = np.searchsorted(text, np.arange(len(block) + 1))
    once = []
    for k, words in enumerate(block):
        if offsets[k] < offsets[k + 1]:
            keep = np.ones(len(words), dtype=bool)
            for start, end, period in (runs[offsets[k] : offsets[k + 1]] - [bounds[k], bounds[k], 0]).tolist():
                keep[start + period : end] = False
            words = itertools.compress(words, keep.tolist())
        once.append(b" ".join(words))
    fields = [runs[:, 0] - bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], fields=list(_RUN))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows), pa.array(once, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed_text`` in place of ``text``.

    ``runs`` lists every run of the text (number of its first word from 0, length and period in
    words) by start and period.  ``collapsed_text`` holds the words joined by one space, without
    those that any run contains after its first period.  A null text, and one without words,
    has no runs and an empty collapsed text.  Rows are taken one by one, so repeated rows and ids
    don't matter.  Other columns stay; any of them named like the new ones is replaced.
    """
    kept = docs.drop("runs", "collapsed_text")
    rows = kept.drop("text").select(F.struct("*").alias("row")) if len(kept.columns) > 1 else None
    source = kept.select(F.struct(*[c for c in kept.columns if c != "text"]).alias("row"), "text") if rows is not None else kept.select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in _blocks(batch.column(batch.num_columns - 1)):
                carried = batch.slice(at, len(block)).columns[:-1]
                at += len(block)
                runs, once = _block_runs(block)
                yield pa.RecordBatch.from_arrays([*carried, runs, once], names=[*batch.schema.names[:-1], "runs", "collapsed_text"])

    found = source.mapInArrow(run, schema_with(source.drop("text"), f"runs {RUNS_TYPE}, collapsed_text string"))
    return found.select("row.*", "runs", "collapsed_text") if rows is not None else found


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Takes (doc_id, text).  Of runs with equally many periods the first counts, then the one with
    the smallest period.  Its columns are null where there is no run.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    # Runs come by start and period, so only a greater ratio replaces the best one so far.
    longest = F.expr("aggregate(runs, get(runs, 0), (best, r) -> if(r.length * best.period > best.length * r.period, r, best))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, longest).alias("best"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )

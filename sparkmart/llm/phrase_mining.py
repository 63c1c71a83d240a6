"""Phrases of two and three words that occur far more often than their parts would by chance.

Frequent phrases are found by dynamic itemset counting.  The documents are dealt into shards that
are scanned in turn, over and over.  Single words are counted from the start.  A longer phrase is
counted as soon as both its parts (all but its last word, all but its first) have reached the
threshold, and until it has been counted in every shard once.  So all lengths are counted side
by side, mostly within two cycles.

These counts live in a table of fixed size, by hash.  Phrases that share a place can only look
more frequent than they are.  One more scan marks the words that frequent phrases consist of, and
a last one counts these words and all phrases that seem frequent, which makes the result exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.shingles import mix, span_hashes
from sparkmart.llm.tables import read_table
from sparkmart.session import ensure_checkpoint_dir, new_work_path

LEAST_COUNT = 10
LONGEST = 3
TOP = 2000
SHARDS = 4
#: The table of counts has 2^25 places, dealt out in 512 parts; a place within its part takes two bytes.
PLACE_BITS, PART_BITS = 25, 16
#: Texts are scanned in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22
#: The last count adds up each phrase over about so many bytes of text before it is shuffled.
TASK_BYTES = 1 << 25
#: Groups of phrases whose best are chosen separately before the best of a language are.
TOP_GROUPS = 64

_GAP, _BREAK = 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x20, 0x09]] = _GAP
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class _Block:
    """The words of some texts, and a hash for every phrase that begins at each of them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        kinds = _KINDS[data]
        solid = kinds == 0
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        first[inner], last[inner - 1] = solid[inner], solid[inner - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last)
        self.data, self.solid = data, solid
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(self.starts, bounds)))
        piece = np.cumsum(kinds == _BREAK)[self.starts] if len(data) else self.starts
        words = mix(span_hashes(data, self.starts, self.ends) ^ seeds[self.text]) if len(self.starts) else np.zeros(0, dtype=np.uint64)
        #: For each length, where its phrases begin, and their hashes.
        self.at, self.keys = [np.arange(len(words))], [words]
        self._by_word = [words]
        for size in range(1, LONGEST):
            at = self.at[-1]
            at = at[at + size < len(words)]
            at = at[(piece[at] == piece[at + size]) & (self.text[at] == self.text[at + size])]
            self.keys.append(mix(self.of(size - 1, at) * np.uint64(0x9E3779B97F4A7C15) ^ words[at + size]))
            self.at.append(at)
            self._by_word.append(np.zeros(len(words), dtype=np.uint64))
            self._by_word[size][at] = self.keys[size]

    def of(self, size: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the phrases of a length (0 for one word) that begin at some words."""
        return self._by_word[size][at]

    def strings(self, size: int, at: np.ndarray) -> pa.Array:
        """The phrases that begin at some words, in lower case and joined by single spaces."""
        # Keep the words and one character after each of them, as a space.
        after = self.ends[:-1] + 1
        after = after[~self.solid[after]]
        keep, plain = self.solid.copy(), _LOWER[self.data]
        keep[after], plain[after] = True, 0x20
        plain, place = plain[keep], np.cumsum(keep) - 1
        start, length = place[self.starts[at]], place[self.ends[at + size]] + 1 - place[self.starts[at]]
        offsets = np.concatenate([[0], np.cumsum(length)])
        chars = plain[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chars)).cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, list[str]]]:
    """Blocks of texts with the language of each."""
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.large_string()).fill_null("")
        seeds = {lang: xxhash.xxh3_64_intdigest(lang) for lang in set(langs)}
        seeds = np.array([seeds[lang] for lang in langs], dtype=np.uint64)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1)
            yield _Block(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start], seeds[start:end]), langs[start:end]
            start = end


def _places(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the places of some hashes are set in a packed array of bits."""
    places = _places(keys)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _scan(now, before) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases whose parts are frequent ``now`` and weren't ``before``, when this shard was last scanned."""

    def counted(block: _Block, size: int) -> np.ndarray:
        at, keys = block.at[size], block.keys[size]
        if size == 0:
            return keys if before is None else keys[:0]
        left, right = block.of(size - 1, at), block.of(size - 1, at + 1)
        active = _holds(now.value, left) & _holds(now.value, right)
        if before is not None:
            active &= ~(_holds(before.value, left) & _holds(before.value, right))
        return keys[active]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in _blocks(batches):
            keys = np.concatenate([counted(block, size) for size in range(LONGEST)])
            yield _tally(keys[~_holds(now.value, keys)])

    return run


def _marked(bits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tally the words of all pairs that seem frequent; longer phrases consist of such pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in _blocks(batches):
            at = block.at[1][_holds(bits.value, block.keys[1])]
            part = np.zeros(len(block.keys[0]), dtype=bool)
            part[at] = part[at + 1] = True
            yield _tally(block.keys[0][part])

    return run


def _tally(keys: np.ndarray) -> pa.RecordBatch:
    """How often each place is hit, by the parts of the table."""
    places, counts = np.unique(_places(keys), return_counts=True)
    parts = np.unique(places >> PART_BITS)
    cuts = np.append(np.searchsorted(places, parts << PART_BITS), len(places))
    rows = [(places[a:b].astype(np.uint16).tobytes(), np.minimum(counts[a:b], 255).astype(np.uint8).tobytes()) for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
        names=["part", "places", "counts"],
    )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each part of the table, up to 255, and compress them."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total = sums.setdefault(part, np.zeros(1 << PART_BITS, dtype=np.uint8))
            places = np.frombuffer(places, dtype=np.uint16)
            total[places] = np.minimum(total[places].astype(np.int32) + np.frombuffer(counts, dtype=np.uint8), 255)
    for part, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([zlib.compress(total, 1)], pa.binary())], names=["part", "total"])


def _add_up(texts: DataFrame, tally: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], table: np.ndarray) -> None:
    """Add the tallies of a scan to the table of counts, up to 255."""
    counts = texts.mapInArrow(tally, "part int, places binary, counts binary")
    # The table's size is fixed, so the sums fit in the driver's memory whatever the input.
    for row in counts.repartition("part").mapInArrow(_summed, "part int, total binary").collect():
        part = table[row.part << PART_BITS : row.part + 1 << PART_BITS]
        part[:] = np.minimum(part.astype(np.int32) + np.frombuffer(zlib.decompress(row.total), dtype=np.uint8), 255)


def _reached(table: np.ndarray, least: int) -> np.ndarray:
    """Packed bits of the places with ``least`` counts or more."""
    return np.concatenate([np.packbits(part >= least, bitorder="little") for part in table.reshape(-1, 1 << PART_BITS)])


def _frequent_places(spark: SparkSession, path: str, least: int) -> np.ndarray:
    """Packed bits of the places of all phrases that may occur ``least`` times or more."""
    table = np.zeros(1 << PLACE_BITS, dtype=np.uint8)
    history: list = []
    idle = 0
    # Words are complete after one cycle, so pairs are active by then and complete after two, and so on.
    while idle < SHARDS and len(history) < LONGEST * SHARDS:
        step = len(history)
        bits = _reached(table, least)
        before = history[step - SHARDS] if step >= SHARDS else None
        if before is not None and np.array_equal(before.value, bits):
            # Nothing has become active since this shard was scanned.
            history.append(before)
            idle += 1
            continue
        idle = 0
        history.append(spark.sparkContext.broadcast(bits))
        _add_up(spark.read.parquet(f"{path}/shard={step % SHARDS}"), _scan(history[-1], before), table)
        if before is not None and not any(later is before for later in history[step - SHARDS + 1 :]):
            before.destroy()
    for bits in {id(b): b for b in history[-SHARDS:]}.values():
        bits.destroy()
    return _reached(table, least)


def _part_places(texts: DataFrame, bits) -> np.ndarray:
    """Packed bits of the places of the words that phrases which seem frequent consist of."""
    marks = np.zeros(1 << PLACE_BITS, dtype=np.uint8)
    _add_up(texts, _marked(bits), marks)
    return _reached(marks, 1)


def _counted(bits, words) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(key, n) of each block's phrases that seem frequent, single words only if marked.

    The key is the phrase, a line feed and the language; an empty phrase stands for all words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, langs in _blocks(batches):
            names = pa.array(langs, pa.string())
            yield _rows(pa.array([""] * len(langs), pa.string()), names, np.bincount(block.text, minlength=len(langs)))
            for size in range(LONGEST):
                seems = _holds(bits.value, block.keys[size])
                if size == 0:
                    seems &= _holds(words.value, block.keys[size])
                _, some, counts = np.unique(block.keys[size][seems], return_index=True, return_counts=True)
                at = block.at[size][seems][some]
                if len(at):
                    yield _rows(block.strings(size, at), names.take(pa.array(block.text[at])), counts)

    return run


def _rows(phrases: pa.Array, langs: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(phrases, langs, "\n"), pa.array(counts, pa.int64())], names=["key", "n"])


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, phrase, n): exact counts of all phrases of two and three words that occur ``least`` times or more, and of their words.

    A row with 0 words and an empty phrase holds the number of all words of a language.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = new_work_path(spark, "phrase-shards")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    size = Observation()
    sharded = texts.observe(size, F.sum(F.octet_length("text")).alias("bytes")).withColumn("shard", F.monotonically_increasing_id() % SHARDS)
    sharded.write.partitionBy("shard").parquet(path)
    # A shard without rows has no folder; an empty one in its place keeps the scans alike.
    for shard in range(SHARDS):
        texts.limit(0).write.mode("append").parquet(f"{path}/shard={shard}")
    bits = spark.sparkContext.broadcast(_frequent_places(spark, path, least))
    texts = spark.read.parquet(path).select("lang", "text")
    words = spark.sparkContext.broadcast(_part_places(texts, bits))
    # Small tasks would each send most phrases again.
    tasks = max(spark.sparkContext.defaultParallelism, (size.get["bytes"] or 0) // TASK_BYTES)
    counts = texts.coalesce(tasks).mapInArrow(_counted(bits, words), "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    phrase = F.substring_index("key", "\n", 1)
    named = counts.where((F.col("n") >= least) | F.col("key").startswith("\n")).select(
        F.expr("substring(key, instr(key, '\\n') + 1)").alias("lang"),
        F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("words"),
        phrase.alias("phrase"),
        "n",
    )
    return named.checkpoint()


def top_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases that hold together best.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` all words of the
    language; ``score`` is a million times a*a/(l*r).  A phrase at least half of whose occurrences
    lie in one longer phrase is left out.  Takes (lang, text); a null language is ``und``, a null text
    is empty, repeated rows count each, and other columns are ignored.
    """
    counts = phrase_counts(docs, least)
    known = lambda phrase, n: counts.where("words > 0").select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.select(
        "lang", "phrase", "a",
        F.explode(F.expr("transform(sequence(1, words - 1), k -> struct(k, substring_index(phrase, ' ', k) as head, substring_index(phrase, ' ', k - words) as tail))")).alias("cut"),
    ).select("lang", "phrase", "a", "cut.*")
    score = F.expr("cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000 div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    weakest = (
        cuts.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))
    )
    inner = F.array(F.concat_ws(" ", words[0], words[1]), F.concat_ws(" ", words[1], words[2]))
    longer = phrases.where("words = 3").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    order = "order by weakest.score desc, a desc, phrase"
    # The best of each group first, so that no task sorts all phrases of a language.
    kept = kept.withColumn("of", F.pmod(F.xxhash64("phrase"), F.lit(TOP_GROUPS)))
    kept = kept.withColumn("rank", F.expr(f"row_number() over (partition by lang, of {order})")).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.expr(f"row_number() over (partition by lang {order})")).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    return kept.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", F.col("all_words").alias("n"), "weakest.score"
    )


def run_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases that hold together best in the documents of each language."""
    return top_phrases(read_table(spark, sf_dir, "documents"))

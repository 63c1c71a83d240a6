"""Exact Jaccard self-join of documents on word shingles, down to connected classes.

Two documents link when their sets of five-word shingles reach the threshold.  Only documents
that share enough of their prefixes are compared:

* All shingles have one global order, that of their hashes.  If two sets reach the threshold,
  then for any n their prefixes of length ``size - needed overlap + n`` share n shingles.
* A shingle in many prefixes is costly: it would pair everything that quotes one passage.  So a
  prefix is longer than a single match asks for, and a pair must share as many more shingles.
  If a document has fewer costly shingles in its prefix than matches are required, each of its
  partners also shares a cheap one, and the costly ones need no pairs at all.
* Documents whose prefixes are too costly for that take part in a second pass with all their
  shingles.  There, groups of near copies are first joined through a few pivots each; then the
  cheapest shingles of every document, again in one global order, pair only documents of
  different groups.  A bitmap of each set rules out most pairs that differ in too many shingles.

Candidates are verified on the whole texts.  Equal sets are one class from the start, so exact
copies are never compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.shingles import distinct, mix, shared, shingle_lists
from sparkmart.llm.tables import checked_broadcast, read_table
from sparkmart.operators.graph import connected_components
from sparkmart.session import ensure_checkpoint_dir

WIDTH = 5
PERCENT = 75
#: A shingle in more prefixes than this is costly.
COSTLY = 48
#: Pivots that a document is compared with in each round that joins groups of near copies before
#: exact pairing.  Later rounds only concern the few documents still outside a group.
PIVOTS = (3, 3)
#: Groups with fewer documents around one shingle are left to exact pairing.
LEAST_GROUP = 8
#: Shingles before each one that tell whether a pair has been found already.
BEFORE = 8
#: Columns that hold the parity of a set's repeated shingles in each of 512 places.
BITS = [f"bits{k}" for k in range(8)]


def needed(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any set it links with."""
    return -(-percent * size // 100)


def extra_matches(size: int) -> int:
    """Matches beyond the first that the prefix of a set of this size allows for."""
    return max(4, size // 10)


def safe_costly(size: int, percent: int) -> int:
    """Costly shingles that a prefix may have when every partner still shares a cheap one.

    The smallest partner has ``needed`` shingles and asks for the fewest matches.
    """
    least = needed(size, percent)
    return min(extra_matches(least), least - 1)


def _sets(docs: DataFrame, emit: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """Apply ``emit`` to every document's set of shingles; gives doc_id and the new columns."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                out = [emit(distinct(s)) for s in shingle_lists(rows.column(1), WIDTH)]
                yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(c) for c in zip(*out))], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {schema}")


def _signature(found: np.ndarray) -> tuple[int, int, int]:
    data = xxhash.xxh3_128_intdigest(found.tobytes())
    return len(found), (data & (1 << 64) - 1) - (1 << 63), (data >> 64) - (1 << 63)


def _prefixes(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, size, token): the prefix of every document in hash order."""

    def emit(found: np.ndarray) -> tuple[int, np.ndarray]:
        length = len(found) - needed(len(found), percent) + 1 + extra_matches(len(found))
        return len(found), found[:length].view(np.int64)

    return _sets(docs, emit, "size long, tokens array<long>").select("doc_id", "size", F.explode("tokens").alias("token"))


def _pairs(tokens: DataFrame, percent: int, *carried: str) -> DataFrame:
    """Pairs of documents that share a token and whose sizes allow a link, once per token."""
    side = lambda n: tokens.select("token", *(F.col(c).alias(c + n) for c in ("doc_id", "size", *carried)))
    fits = (F.col("size_a") * 100 >= F.col("size_b") * percent) & (F.col("size_b") * 100 >= F.col("size_a") * percent)
    return side("_a").join(side("_b"), "token").where((F.col("doc_id_a") < F.col("doc_id_b")) & fits)


def verify(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose whole texts reach the threshold."""
    pairs = pairs.select("a", "b").distinct().persist(StorageLevel.DISK_ONLY)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().persist(StorageLevel.DISK_ONLY)
    texts = docs.select("doc_id", "text").join(checked_broadcast(ids), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                keep = []
                for left, right in zip(*(map(distinct, shingle_lists(rows.column(c), WIDTH)) for c in (2, 3))):
                    both = shared(left, right)
                    keep.append(100 * both >= percent * (len(left) + len(right) - both) > 0)
                yield rows.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    links = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a long, b long")
        .checkpoint()
    )
    for done in (pairs, ids):
        done.unpersist()
    return links


def _first_pass(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links found through cheap prefix shingles, and the documents left for the second pass."""
    tokens = _prefixes(docs, percent)
    counts = tokens.groupBy("token").agg(F.count("*").alias("prefixes")).where("prefixes > 1")
    known = tokens.join(counts, "token").persist(StorageLevel.DISK_ONLY)
    costly = F.col("prefixes") > COSTLY
    size = F.col("size")
    least = F.ceil(size * percent / 100).cast("int")
    matches = lambda n: F.greatest(F.lit(4), F.floor(n / 10).cast("int"))
    heavy = known.where(costly).groupBy("doc_id", "size").agg(F.count("*").cast("int").alias("costly"))
    left = heavy.where(F.col("costly") > F.least(matches(least), least - 1)).select("doc_id").checkpoint()
    # Of the shingles that a pair must share, only as many as either has costly ones may be costly.
    cheap = known.where(~costly).join(heavy.select("doc_id", "costly"), "doc_id", "left").fillna(0, ["costly"])
    asked = lambda side: F.least(1 + matches(F.col(f"size{side}")), F.ceil(F.col(f"size{side}") * percent / 100).cast("int"))
    found = (
        _pairs(cheap, percent, "costly")
        .groupBy(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
        .agg(
            F.count("*").alias("matches"),
            F.first(F.least(asked("_a"), asked("_b")) - F.least("costly_a", "costly_b")).alias("required"),
        )
        .where(F.col("matches") >= F.col("required"))
    )
    links = verify(found, docs, percent)
    known.unpersist()
    return links, left


def _least(found: np.ndarray) -> tuple[int, np.ndarray, list[int]]:
    """Size, shingles, and the smallest shingle under each seed."""
    least = [int(mix(found ^ np.uint64(seed + 1)).min().view(np.int64)) for seed in range(sum(PIVOTS))] if len(found) else []
    return len(found), found.view(np.int64), least


def _pivot_pairs(whole: DataFrame, groups: DataFrame, seeds: range) -> DataFrame:
    """(a, b): documents and the pivot of those with the same smallest shingle under some seed."""
    keys = whole.select("doc_id", F.posexplode("least").alias("seed", "key")).where(F.col("seed").between(seeds[0], seeds[-1]))
    pivots = keys.groupBy("seed", "key").agg(F.min_by("doc_id", F.xxhash64("seed", "doc_id")).alias("pivot"), F.count("*").alias("rows"))
    pairs = keys.join(pivots.where(F.col("rows") >= LEAST_GROUP), ["seed", "key"]).select("doc_id", "pivot").distinct()
    of = lambda c: groups.select(F.col("doc_id").alias(c), F.col("component").alias(f"{c}_of"))
    pairs = pairs.join(of("doc_id"), "doc_id", "left").join(of("pivot"), "pivot", "left")
    apart = F.coalesce("doc_id_of", "doc_id") != F.coalesce("pivot_of", "pivot")
    return pairs.where(apart).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))


def _second_pass(docs: DataFrame, links: DataFrame, left: DataFrame, percent: int) -> DataFrame:
    """All links that join the documents in ``left`` to each other, beyond those known."""
    whole = _sets(docs.join(checked_broadcast(left), "doc_id"), _least, "size long, tokens array<long>, least array<long>")
    whole = whole.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    seed = 0
    for pivots in PIVOTS:
        groups = connected_components(links, "a", "b").withColumnRenamed("node", "doc_id")
        links = links.unionByName(verify(_pivot_pairs(whole, groups, range(seed, seed + pivots)), docs, percent))
        seed += pivots
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "doc_id")
    tokens = whole.select("row", "doc_id", "size", F.explode("tokens").alias("token"))
    tokens = tokens.join(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "token")
    # Shingles of a single set come first in the order; they fill the prefix but match nothing.
    parity = [f"coalesce(bit_xor(if(shiftright(token, 6) & 7 = {k}, shiftleft(1L, int(token & 63)), 0L)), 0L)" for k in range(len(BITS))]
    spread = tokens.groupBy("row", "doc_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("repeated"), *(F.expr(p).alias(b) for p, b in zip(parity, BITS))
    )
    alone = F.col("size") - F.size("repeated")
    length = F.greatest(F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - alone, F.lit(0)).cast("int")
    # Each shingle carries those just before it: a pair that shares one of these has met there already.
    before = f"transform(slice(repeated, greatest(i - {BEFORE - 1}, 1), least(i, {BEFORE})), b -> b.token)"
    entries = F.expr(f"transform(slice(repeated, 1, length), (e, i) -> struct(e.token as token, {before} as before))")
    prefix = spread.withColumn("length", length).join(groups, "doc_id", "left").select(
        "doc_id", "size", *BITS, F.coalesce("component", "doc_id").alias("of"), alone.alias("alone"), F.posexplode_outer(entries).alias("at", "entry")
    )
    prefix = prefix.where("at is not null").select(
        "doc_id", "size", "alone", *BITS, "of", "entry.token", "entry.before", (F.col("size") - F.col("alone") - F.col("at")).alias("rest")
    ).checkpoint()
    # A shingle within a single group has nothing left to join.
    open_tokens = prefix.groupBy("token").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high").select("token")
    # From the first shingle that a pair shares, both must go on long enough to share all it needs.
    sizes = F.col("size_a") + F.col("size_b")
    enough = F.least("rest_a", "rest_b") * (100 + percent) >= sizes * percent
    # Only one of the two has a shingle of a single set, and one more for every bit whose parity differs.
    differ = sum((F.bit_count(F.col(f"{bits}_a").bitwiseXOR(F.col(f"{bits}_b"))) for bits in BITS), F.col("alone_a") + F.col("alone_b"))
    close = differ * (100 + percent) <= sizes * (100 - percent)
    apart = _pairs(prefix.join(open_tokens, "token"), percent, "of", "rest", "alone", "before", *BITS)
    apart = apart.where((F.col("of_a") != F.col("of_b")) & enough & close & ~F.arrays_overlap("before_a", "before_b"))
    return links.unionByName(verify(apart.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")), docs, percent))


def near_duplicate_classes(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links.  A document without words has
    no shingles and stands alone.  Ids identify documents: rows that repeat an id are given the
    same class, and a row with a null id has a null class and links with nothing.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = _sets(docs, _signature, "n_shingles long, key_a long, key_b long").checkpoint()
    named = signed.where("doc_id is not null and n_shingles > 0")
    equal = named.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("b"))
    copies = named.join(equal, ["key_a", "key_b"]).where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct().checkpoint()
    others = docs.where("doc_id is not null").join(checked_broadcast(copies.select(F.col("a").alias("doc_id"))), "doc_id", "left_anti")
    links, left = _first_pass(others, percent)
    if left.limit(1).count():
        links = _second_pass(others, links, left, percent)
    classes = connected_components(links.unionByName(copies), "a", "b")
    return signed.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that are near duplicates of a smaller doc_id."""
    classes = near_duplicate_classes(docs).where("component_id != doc_id").select(F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    return rows.join(checked_broadcast(classes), F.col("id") == F.col("gone"), "left_anti").select("row.*")


def run_near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))

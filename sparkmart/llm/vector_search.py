"""Nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut in two halves, and each half is quantised on its own, so two small
codebooks make up a grid of fine cells.  A query ranks the codes of either half by distance and
passes the grid's cells in order of the sum of both, until they hold enough entries.  Those entries
are ranked by their exact cosine.

The codebooks are fitted on a bounded sample, and on it queries with known neighbours tell how
many entries a search must pass for the wanted recall; every vector is indexed.  Neighbouring cells
share a block of bounded size, and a vector that fills a third of the table spreads over many blocks.
Vectors without clusters have to pass a large share of all cells.  So a query isn't copied for each
cell: it carries the distance of the last one it passes, and blocks of queries meet blocks of entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparkmart.llm.tables import read_table
from sparkmart.session import ensure_checkpoint_dir

#: Vectors that the codebooks are fitted on, at most: those with the smallest hashes of their id.
SAMPLE = 20_000
#: Codes of each half at most; there are as many cells as the square of it.
MOST_CODES = 128
#: Sampled vectors that stand in for queries to learn what share of all vectors a query must pass.
TRIALS = 400
#: A query passes so many vectors at least.
LEAST = 2000
#: Entries and queries that meet in one step, about.
BLOCK_ENTRIES, BLOCK_QUERIES = 4000, 1000
#: Groups that the blocks of entries are dealt into; each group gets a copy of all queries.
GROUPS = 32

INDEXED = "vec_id long, cell int, vector binary"


def fit_codes(halves: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the rows by Lloyd's algorithm from evenly spaced rows; the same every time."""
    centres = halves[np.linspace(0, len(halves) - 1, min(codes, len(halves))).astype(int)]
    for _ in range(rounds):
        nearest = distances(halves, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, halves)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between all rows and all centres."""
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def last_distance(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> float:
    """Summed distance up to which the cells hold ``enough`` entries (all cells, if there are fewer)."""
    away = (first[:, None] + second).ravel()
    order = np.argsort(away)
    return float(away[order[min(np.searchsorted(np.cumsum(counts[order]), enough), len(order) - 1)]])


def share_for_recall(units: np.ndarray, books: list[np.ndarray], k: int, recall: float) -> float:
    """Share of the vectors that searches pass before they have met ``recall`` of the k nearest."""
    cut = books[0].shape[1]
    first, second = distances(units[:, :cut], books[0]), distances(units[:, cut:], books[1])
    codes = first.argmin(axis=1), second.argmin(axis=1)
    shares = []
    for query in range(0, len(units), max(1, len(units) // TRIALS)):
        score = units @ units[query]
        score[query] = -np.inf
        away = first[query][codes[0]] + second[query][codes[1]]
        best = np.argpartition(-score, min(k, len(score) - 1))[:k]
        shares.append(np.searchsorted(np.sort(away), away[best], side="right") / len(units))
    return float(np.quantile(np.concatenate(shares), recall))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _vectors(column: pa.Array) -> np.ndarray:
    """The rows of a binary column of doubles."""
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _packed(vectors: np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() for v in vectors], pa.binary())


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _best(ids: np.ndarray, units: np.ndarray, own: np.ndarray, queries: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, entry, cosine) of each query's k best entries, ties by id; equal vectors get equal scores.

    ``rough`` has the cosines of all pairs, up to rounding, and -inf for those that don't count.
    """
    bar = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
    of, near = np.nonzero((rough >= bar[:, None] - 1e-9) & (rough > -np.inf))
    scores = np.empty(len(of))
    for at in range(0, len(of), 50_000):  # a crowd of equal vectors makes many pairs
        part = slice(at, at + 50_000)
        scores[part] = (units[near[part]] * queries[of[part]]).sum(axis=1)
    order = np.lexsort((ids[near], -scores, of))
    of, near, scores = of[order], near[order], scores[order]
    top = np.arange(len(of)) - np.searchsorted(of, of) < k
    return own[of[top]], ids[near[top]], scores[top]


def nearest(vectors: DataFrame, queries: str, k: int = 5, recall: float = 0.96) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of all other vectors for each query.

    ``vectors`` has columns vec_id and embedding; ``queries`` is an SQL condition on vec_id.
    ``recall`` is the share of true neighbours to find on average.

    Vectors that are null, zero or empty, hold a null or non-finite component, or differ in
    length from the most common one take no part, nor do null ids.  With k or fewer others, all
    of them are returned.  Repeated rows are separate entries, but one query.  Ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    lengths = clean.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"))
    common = lengths.orderBy(F.desc("rows"), "length").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("vector") == common["length"])
    rows, cut = common["rows"], (common["length"] + 1) // 2
    # Ids with small hashes, about twice as many as wanted, so that a task doesn't sort all vectors.
    few = clean.where(F.xxhash64("vec_id") < int(-(2**63) + 2**64 * 2 * SAMPLE / rows)) if rows > 4 * SAMPLE else clean
    sample = few.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    units = _unit(_matrix(sample))
    codes = int(min(MOST_CODES, max(2, 2 * rows**0.25)))
    books = [fit_codes(half, codes) for half in (units[:, :cut], units[:, cut:])]

    enough = max(LEAST, int(share_for_recall(units, books, k, recall) * rows)) + 1

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _unit(_matrix(batch.column(1)))
                first, second = (distances(h, b).argmin(axis=1) for h, b in zip((units[:, :cut], units[:, cut:]), books))
                cells = pa.array((first * len(books[1]) + second).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0), cells, _packed(_matrix(batch.column(1)))], names=["vec_id", "cell", "vector"])

    indexed = clean.mapInArrow(index, INDEXED).checkpoint()
    counts = np.zeros(len(books[0]) * len(books[1]), dtype=np.int64)
    for row in indexed.groupBy("cell").count().collect():  # a row per cell: the square of the codes at most
        counts[row["cell"]] = row["count"]

    first_block = (np.cumsum(counts) - counts) // BLOCK_ENTRIES
    blocks = np.maximum(1, -(-counts // BLOCK_ENTRIES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, spread = batch.column(1).to_numpy(), batch.column(3).to_numpy()
            block = pa.array(first_block[cells] + spread % blocks[cells])
            yield pa.RecordBatch.from_arrays([block, *batch.columns[:3]], names=["block", "vec_id", "cell", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _unit(_vectors(batch.column(1)))
                away = [distances(h, b) for h, b in zip((units[:, :cut], units[:, cut:]), books)]
                last = pa.array([last_distance(a, b, counts, enough) for a, b in zip(*away)])
                yield pa.RecordBatch.from_arrays([batch.column(0), last, batch.column(1)], names=["vec_id", "last", "vector"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                entries, asked = (batch.column(c)[row].values for c in (0, 1))
                cells = entries.field("cell").to_numpy()
                order = np.argsort(cells, kind="stable")
                cells, ids = cells[order], entries.field("vec_id").to_numpy()[order]
                units, queries = _unit(_vectors(entries.field("vector")))[order], _unit(_vectors(asked.field("vector")))
                own, last = asked.field("vec_id").to_numpy(), asked.field("last").to_numpy()
                first, second = (distances(h, b) for h, b in zip((queries[:, :cut], queries[:, cut:]), books))
                rough = np.full((len(own), len(ids)), -np.inf)
                starts = np.flatnonzero(np.diff(cells, prepend=-1))
                for start, end in zip(starts, [*starts[1:], len(cells)]):
                    i, j = divmod(int(cells[start]), len(books[1]))
                    passing = np.flatnonzero(first[:, i] + second[:, j] <= last + 1e-9)
                    rough[passing, start:end] = queries[passing] @ units[start:end].T
                rough[own[:, None] == ids] = -np.inf
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _best(ids, units, own, queries, rough, k)], names=["query_id", "vec_id", "score"])

    dealt = indexed.withColumn("spread", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(1 << 30))).mapInArrow(deal, f"block long, {INDEXED}")
    entries = dealt.groupBy("block").agg(F.collect_list(F.struct("vec_id", "cell", "vector")).alias("entries"))
    once = indexed.where(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = once.mapInArrow(probe, "vec_id long, last double, vector binary")
    parts = F.pmod(F.xxhash64("vec_id"), F.lit(indexed.where(queries).count() // BLOCK_QUERIES + 1))
    asked = asked.groupBy(parts.alias("part")).agg(F.collect_list(F.struct("vec_id", "last", "vector")).alias("asked"))
    groups = min(GROUPS, rows // BLOCK_ENTRIES + 1)
    everywhere = asked.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "asked")
    # Spark would judge the copied queries by their size before copying, and broadcast them from the driver.
    met = entries.withColumn("group", (F.col("block") % groups).cast("int")).join(everywhere.hint("merge"), "group").select("entries", "asked")
    ranked = met.mapInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(read_table(spark, sf_dir, "embeddings"), "vec_id % 50 = 0")

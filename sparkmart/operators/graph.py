"""Graph operators on edge DataFrames: connected components and PageRank.

Both iterate whole-graph DataFrame steps (joins and aggregations), so every iteration
is distributed.  Intermediate results are checkpointed to the shared checkpoint folder
every few iterations to keep lineage short and to survive lost executors; only a
one-row convergence summary reaches the driver per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.session import ensure_checkpoint_dir


#: Edges that one partition of a graph job holds.
EDGES_PER_PARTITION = 250_000


def _partitions(edges: int) -> int:
    return max(1, -(-edges // EDGES_PER_PARTITION))


def _with_lowest(edges: DataFrame, small: bool) -> DataFrame:
    """Add ``m``, the smallest neighbour of ``u``.

    Few edges lie in one partition, where a window needs no shuffle.  Among many, a node may have
    more neighbours than a task should sort, so they are aggregated and joined instead.
    """
    if small:
        return edges.withColumn("m", F.min("v").over(Window.partitionBy("u")))
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node of an undirected edge list; component = smallest node.

    Alternates two steps until the edges no longer change.  The first links each node's larger
    neighbours to its smallest one, the second links a node and its smaller neighbours to the
    smallest of them.  Both keep components intact, and together they turn every component
    into a star around its smallest node in a number of rounds that grows with the logarithm
    of its size, also for long chains.  Self-links and NULL ends don't count.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    high, low = F.greatest(src, dst), F.least(src, dst)
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    e = e.select(high.alias("u"), low.alias("v")).distinct().checkpoint()
    edge = lambda u, v: F.struct(F.expr(u).alias("u"), F.expr(v).alias("v"))
    state, parts = None, _partitions(e.count())
    while True:
        # Few edges in many partitions would leave a crowd of tiny files in every round.
        e = e.coalesce(parts)
        both = e.select(F.inline(F.array(edge("u", "v"), edge("v", "u"))))
        large = _with_lowest(both, parts == 1).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        small = _with_lowest(large.coalesce(parts).distinct(), parts == 1).coalesce(parts)
        links = small.select(F.inline(F.array(edge("v", "m"), edge("u", "m")))).where("u != v")
        e = links.distinct().checkpoint()
        # A sum of row hashes that fits a decimal tells whether a round changed any edge.
        now = tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == state:
            break
        state, parts = now, _partitions(now[0])
    centres = e.select("v").distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        centres.select(F.col("v").alias("node"), F.col("v").alias("component"))
    )


def pagerank(
    edges: DataFrame,
    src: str,
    dst: str,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
    checkpoint_every: int = 10,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """(node, rank): stationary PageRank over distinct directed edges, self-links dropped.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/out(u) + dangling mass / N), where
    the mass of nodes without out-edges is spread evenly.  ``nodes`` (one column) may add
    nodes that have no edge, such as posts whose only link is to themselves; by default
    the nodes are the ends of the edges.  Iterates until no rank moves by more than
    ``tolerance``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    ends = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node")))
    if nodes is not None:
        ends = ends.unionByName(nodes.select(F.col(nodes.columns[0]).alias("node")).where(F.col("node").isNotNull()))
    nodes = ends.distinct()
    outdeg = e.groupBy("u").agg(F.count("*").alias("deg"))
    # Each node also gets a zero-weight row to itself that carries its previous rank and
    # dangling flag, so an iteration reads the previous ranks exactly once.
    flow = e.join(outdeg, "u").select("u", "v", (F.lit(1.0) / F.col("deg")).alias("w"), F.lit(False).alias("own"))
    own = nodes.select(F.col("node").alias("u"), F.col("node").alias("v"), F.lit(0.0).alias("w"), F.lit(True).alias("own"))
    flow = flow.unionByName(own).checkpoint()
    dangling = nodes.join(outdeg.select(F.col("u").alias("node"), F.lit(False).alias("d")), "node", "left").select(
        "node", F.coalesce("d", F.lit(True)).alias("dangling")
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node long, rank double")
    ranks = dangling.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for i in range(max_iterations):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        j = flow.join(ranks.select(F.col("node").alias("u"), "rank", "dangling"), "u")
        new = j.groupBy(F.col("v").alias("node")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("w"))).alias("rank"),
            F.max(F.when(F.col("own"), F.col("rank"))).alias("prev"),
            F.max(F.when(F.col("own"), F.col("dangling"))).alias("dangling"),
        )
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.cache()
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("prev"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"),
        ).first()
        ranks.unpersist()
        ranks = new.drop("prev")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] is None or stats["delta"] <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still move by {stats['delta']} after {max_iterations} iterations")
    return ranks.select("node", "rank")

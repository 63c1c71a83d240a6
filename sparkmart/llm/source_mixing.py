"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words.  Document rates are sought that meet the targets
and stay, in relative entropy weighted by words, as close as they can to the given base rates.
The convex dual of that problem has one multiplier per source, and the rate of a document is
its base rate tilted by the exponential of its source's multiplier, up to a cap.  Newton steps
on all multipliers at once, each one an aggregation over the corpus, solve the dual; a bracket
around every multiplier keeps the steps safe where the cap bends the curve.

Rates then become whole copies.  Inside small random cells of a source, documents go from long
to short, and each rounds to the side that makes up for what the ones before it left over.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.quality_rules import BLANKS
from sparkmart.llm.tables import checked_broadcast, read_table, schema_with
from sparkmart.operators.relational import surrogate_key
from sparkmart.session import ensure_checkpoint_dir

#: Documents in a cell on average: what one task rounds together, whatever a source's size.
CELL_ROWS = 500
#: A solved multiplier meets its target to this share of it.
TOLERANCE = 1e-10


def word_count(text: str = "text") -> Column:
    """Number of words of the whole text; 0 for null."""
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BLANKS), ""))
    return words.cast("long")


def weigh_by_rank(totals: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, in code point order with null last, the weights over and over again."""
    ranked = surrogate_key(totals, [F.col("source").asc_nulls_last()], "rank", start=0)
    table = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", F.get(table, (F.col("rank") % len(weights)).cast("int"))).drop("rank")


def capped_targets(totals: DataFrame, total: float, cap: float) -> DataFrame:
    """``totals`` (source, source_size, weight) with ``target``: shares of ``total`` by weight.

    No target exceeds ``cap`` times its source's size; the excess goes to the other sources by
    weight until none is above.  Only a row of sums per round reaches the driver.
    """
    limit = cap * F.col("source_size")
    share = 0.0
    while True:
        full = F.col("weight") * share >= limit
        sums = totals.agg(
            F.sum(F.when(full, limit).otherwise(0.0)).alias("taken"), F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("free")
        ).first()
        if not sums["free"]:
            return totals.withColumn("target", limit)
        better = (total - sums["taken"]) / sums["free"]
        if better <= share * (1 + 1e-15):
            return totals.withColumn("target", F.least(F.col("weight") * share, limit))
        share = better


def solve_tilts(masses: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``targets`` with each source's multiplier ``tilt``.

    ``masses`` has the words of every source by base rate (source, base, words).  Documents
    with equal base rates move together, so this table stands for the whole corpus.
    """
    solved = F.abs(F.col("gap")) <= TOLERANCE * F.col("target")
    state = targets.select("source", "target", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"))
    while True:
        raw = F.col("base") * F.exp("tilt")
        joined = checked_broadcast(state.withColumnRenamed("source", "of"))
        sums = (
            masses.join(joined, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source", "target", "tilt", "low", "high")
            .agg(
                (F.sum(F.col("words") * F.least(raw, F.lit(cap))) - F.col("target")).alias("gap"),
                F.sum(F.when(raw < cap, F.col("words") * raw).otherwise(0.0)).alias("slope"),
            )
            .withColumn("low", F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high")))
        )
        newton = F.col("tilt") - F.col("gap") / F.nullif(F.col("slope"), F.lit(0.0))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        middle = (F.col("low") + F.col("high")) / 2
        stuck = F.col("high") - F.col("low") < 1e-14
        step = F.when(solved | stuck, F.col("tilt")).when(inside, newton).otherwise(middle)
        state = sums.withColumn("open", ~(solved | stuck)).withColumn("tilt", step).drop("gap", "slope").checkpoint()
        if not state.where("open").limit(1).count():
            return state.select("source", "tilt")
        state = state.drop("open")


def _round_cell(cell: pa.Table) -> pa.Table:
    """Whole copies for the documents of one cell, long ones first."""
    rows = cell.select(["size", "rate", "order"]).to_pandas().reset_index().sort_values(["size", "order"], ascending=[False, True])
    copies, owed = [0] * len(rows), 0.0
    for at, size, rate in zip(rows["index"], rows["size"], rows["rate"]):
        least = int(rate)
        owed += rate * size
        wanted = round(owed / size) if size else round(rate)
        copies[at] = min(max(wanted, least), least + (rate > least))
        owed -= copies[at] * size
    return cell.append_column("copies", pa.array(copies, pa.int64()))


def mix_sources(
    docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), growth: float = 1.5, cap: float = 2.0, base: Column | None = None
) -> DataFrame:
    """(row, size, source_size, target, copies) for every row of ``docs``, kept whole in ``row``.

    ``growth`` times all words are shared among the sources by weight; ``cap`` limits both a
    source's target and a document's copies.  ``base`` (default 1) is the rate a document would
    have without targets.  A null source is a source of its own and a null size counts as 0.
    Repeated rows are separate documents.  An empty table gives an empty result.  The outcome
    depends only on the rows, not on their order or partitioning.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind]
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("source").alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        (base if base is not None else F.lit(1.0)).cast("double").alias("base"),
        F.xxhash64(*hashed).alias("order"),
    )
    masses = sized.groupBy("source", "base").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).checkpoint()
    totals = masses.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("rows").alias("rows"))
    total = growth * (masses.agg(F.sum("words")).first()[0] or 0)
    targets = capped_targets(weigh_by_rank(totals, weights), total, cap).checkpoint()
    tilts = solve_tilts(masses, targets, cap).withColumnRenamed("source", "of")
    plan = targets.join(tilts, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), "source_size", "target", "tilt", F.ceil(F.col("rows") / CELL_ROWS).alias("cells")
    )
    rated = sized.join(checked_broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "source", "size", "order", "source_size", "target",
        F.round(F.least(F.col("base") * F.exp("tilt"), F.lit(cap)), 12).alias("rate"),
        F.pmod("order", "cells").alias("cell"),
    )
    rounded = rated.groupBy("source", "cell").applyInArrow(_round_cell, schema_with(rated, "copies long"))
    return rounded.select("row", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as it has copies."""
    mixed = mix_sources(docs, word_count())
    return mixed.select("row", F.explode(F.expr("array_repeat(1, cast(copies as int))"))).select("row.*")


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", word_count().alias("words"))
    mixed = mix_sources(docs, F.col("words"))
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), F.col("row.source").alias("source"), "copies"
    )

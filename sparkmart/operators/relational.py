"""Relational building blocks: projection, code filters, semi joins, latest row, keys.

Every operator takes and returns a DataFrame and works on any table, because it
is given column names rather than knowing a schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.session import ensure_checkpoint_dir


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection; unmapped columns pass through, absent names are ignored.

    A single ``select`` lets swaps such as ``a -> b, b -> a`` work.
    """
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Keep exactly the target's columns, in declared order, cast to the declared types.

    A missing column is an error rather than a silent NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for conformance: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def filter_codes(df: DataFrame, column: str, codes: Iterable[int]) -> DataFrame:
    """Keep rows whose code is one of ``codes``; a NULL code is dropped."""
    return df.where(F.col(column).isin(list(codes)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def fill_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL becomes 0 in the listed measures only."""
    return df.fillna(0, subset=list(columns))


def lookup_key(df: DataFrame, dim: DataFrame, on: str, key: str) -> DataFrame:
    """Swap a natural value for its key by exact match; unmatched rows are dropped."""
    return df.join(dim.select(on, key), on=on, how="inner")


def flag_referenced(
    df: DataFrame, key: str, refs: DataFrame, ref_col: str, out: str
) -> DataFrame:
    """Mark with a boolean the rows whose ``key`` some row of ``refs`` points at.

    The referenced values are made distinct first, so a value named twice never
    duplicates a row.
    """
    hits = refs.where(F.col(ref_col).isNotNull()).select(F.col(ref_col).alias(key)).distinct()
    hits = hits.withColumn(out, F.lit(True))
    return df.join(hits, on=key, how="left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def role_lookup(
    df: DataFrame, lookup: DataFrame, lookup_key_col: str, roles: Mapping[str, str], value: str
) -> DataFrame:
    """Left-join ``lookup`` once per role, taking ``value`` into the named output column."""
    out = df
    for fk, out_col in roles.items():
        side = lookup.select(
            F.col(lookup_key_col).alias(f"__k_{out_col}"), F.col(value).alias(out_col)
        )
        out = out.join(side, F.col(fk) == F.col(f"__k_{out_col}"), "left").drop(f"__k_{out_col}")
    return out


def keep_with_parent(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Drop child rows whose parent is absent (NULL references are dropped too).

    A semi join never duplicates a child row.  Spark picks broadcast or a shuffled
    join from the parent's measured size (AQE), so a large parent is never broadcast.
    """
    return child.join(parent.select(F.col(pk).alias(fk)), on=fk, how="left_semi").select(*child.columns)


#: Keys that a broadcast may hold; a longer list is joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def settled_keys(keys: DataFrame) -> DataFrame:
    """A list of keys, worked out once and kept, with a broadcast hint if it is short.

    Spark shuffles both sides of a join before it learns how small one of them is.  Rows
    that are joined with a settled list stay where they are.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    kept = keys.checkpoint()
    return F.broadcast(kept) if kept.count() <= BROADCAST_KEYS else kept


def keep_with_parent_in_place(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """``keep_with_parent`` for rows with long texts: only keys are shuffled, to list those without a parent."""
    known = child.where(F.col(fk).isNotNull())
    lost = known.select(fk).distinct().join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
    return known.join(settled_keys(lost), fk, "left_anti").select(*child.columns)


def keep_known_codes(df: DataFrame, column: str, codes: DataFrame, code_col: str) -> DataFrame:
    """Keep rows whose code is in a small code table (broadcast: code tables are literal)."""
    small = F.broadcast(codes.select(F.col(code_col).alias(column)))
    return df.join(small, on=column, how="left_semi").select(*df.columns)


def keep_valid_edges(
    edges: DataFrame, src: str, dst: str, nodes: DataFrame, node_key: str
) -> DataFrame:
    """Keep edges whose two ends are both present; self-links and repeats stay."""
    return keep_with_parent(keep_with_parent(edges, src, nodes, node_key), dst, nodes, node_key)


def explode_list(df: DataFrame, column: str, out: str) -> DataFrame:
    """One row per element of an array column; a NULL or empty list gives no rows."""
    return df.select(*[c for c in df.columns if c != column], F.explode(F.col(column)).alias(out))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of a denormalized column set; NULL counts as a value."""
    return df.select(*columns).distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """The newest row per key: greatest ``order`` tuple, NULLs losing to any value.

    Written as a ``max`` over a struct rather than a window, so Spark aggregates
    partially before the shuffle: a key holding a third of all rows costs one row per
    map task, not one giant sorted partition.  Exact repeats of a row do not matter.
    """
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    latest = df.groupBy(*keys).agg(F.max(ordered).alias("__latest"))
    return latest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in [*order, *payload]])


def dedup_by_id(df: DataFrame, id_col: str = "Id") -> DataFrame:
    """One row per id, for tables whose rows with equal ids are exact copies."""
    return df.dropDuplicates([id_col])


def dedup_by_id_in_place(df: DataFrame, id_col: str = "Id") -> DataFrame:
    """``dedup_by_id`` for rows with long texts: only repeated rows are shuffled."""
    repeated = settled_keys(
        df.groupBy(F.col(id_col).alias("__id")).agg(F.count("*").alias("__n")).where(F.col("__n") > 1).select("__id")
    )
    same = F.col(id_col).eqNullSafe(F.col("__id"))
    return df.join(repeated, same, "left_anti").unionByName(dedup_by_id(df.join(repeated, same, "left_semi"), id_col))


def surrogate_key(df: DataFrame, order: Sequence[str | Column], out: str, start: int = 1) -> DataFrame:
    """Add dense keys ``start, start+1, ...`` following the sort order ``order``.

    A global ``row_number`` would run in one task.  Instead the rows are range
    partitioned and sorted, numbered inside each partition, and checkpointed to the
    shared checkpoint folder so the numbering is fixed; each partition's offset is the
    running total of the partition sizes (one small row per partition reaches the
    driver).  Equal input gives equal keys.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("__rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__rid"), 33)
    sizes = {
        r["p"]: r["n"] for r in numbered.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect()
    }
    offsets, total = [], 0
    for p in range(max(sizes) + 1 if sizes else 0):
        offsets.append(total)
        total += sizes.get(p, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
    local = F.col("__rid").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(out, offset + local + F.lit(start)).drop("__rid")


def stable_key(df: DataFrame, natural_key: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add a distinct positive key per row in a single pass, without a checkpoint.

    Rows are hash-partitioned on the natural key into a fixed number of partitions and
    sorted inside each, so every partition's contents and order are the same on every
    computation; the key is the partition number and position (``monotonically_increasing_id``
    + 1).  A recomputed task after a lost executor therefore yields the same keys.  Keys
    are unique and stable for the same input and partition count, but not consecutive.
    The natural key must be unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n, F.col(natural_key))
        .sortWithinPartitions(natural_key)
        .withColumn(out, F.monotonically_increasing_id() + F.lit(1))
    )

"""Integrity rules as table-level Spark jobs.

Parquet tables enforce no keys, so primary keys, required columns, text lengths and
foreign keys are checked by queries driven from each table's ``TableSpec``.  Checks
return violation summaries; ``flag_violations`` tags each row with the first rule it
breaks so a load can quarantine it.  Delete and key-update propagation follow the
declared cascade, set-NULL and block rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.relational import settled_keys
from sparkmart.spec import AS_OF, TableSpec

RULES = ("primary_key", "not_null", "domain", "foreign_key")


def _union(frames: Sequence[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else empty


def key_text(columns: Sequence[str]) -> Column:
    """Key columns as decimal text or 'NULL', joined by '|'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, key_value, occurrences) for key values on two or more rows; NULLs group together."""
    pk = list(spec.primary_key)
    dup = df.groupBy(*pk).agg(F.count("*").alias("occurrences")).where(F.col("occurrences") > 1)
    return dup.select(F.lit(spec.name).alias("table_name"), key_text(pk).alias("key_value"), "occurrences")


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, null_count) for required or key columns holding NULL; one scan."""
    cols = spec.not_null
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("s")
    )
    return stacked.select(
        F.lit(spec.name).alias("table_name"), "s.column_name", F.col("s.null_count").cast("long").alias("null_count")
    ).where(F.col("null_count") > 0)


def check_domains(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, max_length, violations, longest) for texts over their limit.

    Length counts Unicode code points; NULL never violates.  One scan per table.
    """
    if not spec.lengths:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, max_length int, violations long, longest int"
        )
    aggs = []
    for c, n in spec.lengths.items():
        aggs.append(F.count_if(F.length(c) > n).alias(f"v_{c}"))
        aggs.append(F.max(F.length(c)).alias(f"l_{c}"))
    row = df.agg(*aggs)
    stacked = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), F.lit(n).alias("max_length"),
                        F.col(f"v_{c}").cast("long").alias("violations"), F.col(f"l_{c}").cast("int").alias("longest"),
                    )
                    for c, n in spec.lengths.items()
                ]
            )
        ).alias("s")
    )
    return stacked.select(F.lit(spec.name).alias("table_name"), "s.*").where(F.col("violations") > 0)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (anti join)."""
    keys = parent.select(F.col(pk).alias("__pk"))
    c = child.where(F.col(fk).isNotNull())
    return c.join(keys, c[fk] == keys["__pk"], "left_anti")


def check_foreign_keys(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """(table_name, column_name, parent_table, orphan_count) per foreign key with orphans."""
    frames = []
    for name, spec in specs.items():
        if name not in tables:
            continue
        for fk in spec.foreign_keys:
            if fk.parent not in tables:
                continue
            o = orphans(tables[name], fk.column, tables[fk.parent], fk.parent_column)
            frames.append(
                o.agg(F.count("*").alias("orphan_count")).select(
                    F.lit(name).alias("table_name"), F.lit(fk.column).alias("column_name"),
                    F.lit(fk.parent).alias("parent_table"), "orphan_count",
                )
            )
    spark = next(iter(tables.values())).sparkSession
    empty = spark.createDataFrame([], "table_name string, column_name string, parent_table string, orphan_count long")
    return _union(frames, empty).where(F.col("orphan_count") > 0)


def flag_violations(
    df: DataFrame, spec: TableSpec, published_parents: Mapping[str, DataFrame], keys_only: bool = False
) -> DataFrame:
    """Add ``__rule``: the first rule the row breaks (NULL when it breaks none).

    Order: primary_key, not_null, domain, foreign_key.  Duplicate keys are found with a
    partially aggregated count and joined back (the duplicate set is small, so the
    optimizer broadcasts it at run time); each foreign key is a left join to the
    published parent's keys, which are unique because duplicates were held back there.

    With ``keys_only``, the result has one row per primary key value and no other columns.
    Rows with equal keys break the same first rule, so one pass over ``df`` is enough.
    """
    pk = list(spec.primary_key)
    null_cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.not_null], F.lit(False))
    dom_cond = reduce(lambda a, b: a | b, [F.length(c) > n for c, n in spec.lengths.items()], F.lit(False))
    # Worked out before the joins, so that a reader of keys and rules alone moves no text.
    out = df.withColumns({"__null": null_cond, "__long": dom_cond})
    if keys_only:
        checked = dict.fromkeys(["__null", "__long", *[fk.column for fk in spec.foreign_keys if fk.column not in pk]])
        # What is checked on a row matters only where its key has no other row.
        out = out.groupBy(*pk).agg((F.count("*") > 1).alias("__dup"), *[F.min(c).alias(c) for c in checked])
    elif pk:
        dup = (
            df.groupBy(*pk).agg(F.count("*").alias("__n")).where(F.col("__n") > 1)
            .select(*[F.col(c).alias(f"__dk_{c}") for c in pk], F.lit(True).alias("__dup"))
        )
        cond = reduce(lambda a, b: a & b, [out[c].eqNullSafe(dup[f"__dk_{c}"]) for c in pk])
        out = out.join(dup, cond, "left").drop(*[f"__dk_{c}" for c in pk])
    else:
        out = out.withColumn("__dup", F.lit(None).cast("boolean"))
    fk_conds = []
    for i, fk in enumerate(spec.foreign_keys):
        parent = published_parents.get(fk.parent)
        if parent is None:
            continue
        keys = parent.select(F.col(fk.parent_column).alias(f"__fk{i}"), F.lit(True).alias(f"__ok{i}"))
        out = out.join(keys, out[fk.column] == keys[f"__fk{i}"], "left").drop(f"__fk{i}")
        fk_conds.append(F.col(fk.column).isNotNull() & F.col(f"__ok{i}").isNull())
    fk_cond = reduce(lambda a, b: a | b, fk_conds, F.lit(False))
    rule = (
        F.when(F.coalesce(F.col("__dup"), F.lit(False)), "primary_key")
        .when(F.col("__null"), "not_null")
        .when(F.col("__long"), "domain")
        .when(fk_cond, "foreign_key")
    )
    return out.withColumn("__rule", rule).select(*(pk if keys_only else df.columns), "__rule")


def flag_violations_in_place(
    df: DataFrame, spec: TableSpec, published_parents: Mapping[str, DataFrame]
) -> DataFrame:
    """``flag_violations`` for rows with long texts: only keys are shuffled.

    Rows with equal primary keys break the same first rule, so the keys of all rows that
    break one are listed first, and the rows are joined with that list where they are.
    """
    pk = list(spec.primary_key)
    if not pk:
        return flag_violations(df, spec, published_parents)
    flagged = flag_violations(df, spec, published_parents, keys_only=True).where(F.col("__rule").isNotNull())
    broken = settled_keys(flagged.select(*[F.col(c).alias(f"__k_{c}") for c in pk], "__rule"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in pk])
    return df.join(broken, same, "left").select(*df.columns, "__rule")


def apply_defaults(df: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """Add declared defaults for columns absent from ``df``; present columns are never filled.

    ``as_of`` is the load time used for time columns defaulting to it.
    """
    types = {f.name: f.dataType for f in spec.schema.fields}
    missing = {
        c: (F.lit(as_of) if v is AS_OF else F.lit(v)).cast(types[c])
        for c, v in spec.defaults.items()
        if c not in df.columns
    }
    return df.withColumns(missing) if missing else df


def _referencing(specs: Mapping[str, TableSpec], parent: str) -> list[tuple[str, object]]:
    return [(name, fk) for name, spec in specs.items() for fk in spec.foreign_keys if fk.parent == parent]


def propagate_deletes(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], table: str, keys: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame, dict[str, dict[str, DataFrame]]]:
    """Delete the rows of ``table`` whose key is in ``keys`` (one column, the key's name).

    A key referenced through a blocking foreign key is not deleted; its rows all stay.
    Cascading references lose their rows; set-NULL references keep their rows with the
    column nulled.  Returns (changed tables, blocked keys, per-table counts frames with
    ``deleted`` and ``nulled`` row sets) so callers can report what happened.
    """
    pk = specs[table].primary_key[0]
    request = keys.select(F.col(keys.columns[0]).alias(pk)).distinct()
    blockers = []
    for child, fk in _referencing(specs, table):
        if fk.on_delete == "block" and child in tables:
            c = tables[child]
            blockers.append(c.where(F.col(fk.column).isNotNull()).select(F.col(fk.column).alias(pk)))
    blocked = request.join(_union(blockers, request.limit(0)).distinct(), pk, "left_semi") if blockers else request.limit(0)
    doomed = settled_keys(request.join(blocked, pk, "left_anti"))

    changed: dict[str, DataFrame] = {table: tables[table].join(doomed, pk, "left_anti")}
    effects: dict[str, dict[str, DataFrame]] = {table: {"deleted": tables[table].join(doomed, pk, "left_semi")}}
    for child, fk in _referencing(specs, table):
        if child not in tables or fk.on_delete == "block":
            continue
        base = changed.get(child, tables[child])
        d = doomed.select(F.col(pk).alias("__del"), F.lit(True).alias("__hit"))
        j = base.join(d, base[fk.column] == d["__del"], "left").drop("__del")
        hit = F.coalesce(F.col("__hit"), F.lit(False))
        if fk.on_delete == "cascade":
            effects.setdefault(child, {})["deleted"] = j.where(hit).drop("__hit")
            changed[child] = j.where(~hit).drop("__hit")
        else:
            effects.setdefault(child, {})["nulled"] = j.where(hit).drop("__hit")
            changed[child] = j.withColumn(
                fk.column, F.when(hit, F.lit(None).cast(base.schema[fk.column].dataType)).otherwise(F.col(fk.column))
            ).drop("__hit")
    return changed, blocked, effects


def propagate_key_updates(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    table: str,
    mapping: DataFrame,
    touched: str | None = None,
    as_of=None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Re-key ``table`` by ``mapping`` (columns ``old``, ``new``) and cascade into references.

    An old key referenced through a blocking foreign key keeps its old value everywhere.
    When ``touched`` names a column of ``table`` (such as a last-activity time), re-keyed
    rows get ``as_of`` in it.  Returns (changed tables, effective mapping with ``old``,
    ``new`` and ``blocked``).
    """
    pk = specs[table].primary_key[0]
    blockers = []
    for child, fk in _referencing(specs, table):
        if fk.on_update == "block" and child in tables:
            blockers.append(tables[child].where(F.col(fk.column).isNotNull()).select(F.col(fk.column).alias("old")))
    m = mapping.select("old", "new")
    if blockers:
        blocked_keys = _union(blockers, m.select("old").limit(0)).distinct().withColumn("__b", F.lit(True))
        m = m.join(blocked_keys, "old", "left").withColumn("blocked", F.coalesce(F.col("__b"), F.lit(False))).drop("__b")
    else:
        m = m.withColumn("blocked", F.lit(False))
    m = settled_keys(m)
    effective = m.where(~F.col("blocked")).select("old", "new")

    def remap(df: DataFrame, column: str, touch: str | None = None) -> DataFrame:
        e = effective.select(F.col("old").alias("__old"), F.col("new").alias("__new"))
        j = df.join(e, df[column] == e["__old"], "left")
        if touch:
            j = j.withColumn(
                touch, F.when(F.col("__new").isNotNull(), F.lit(as_of).cast(df.schema[touch].dataType)).otherwise(F.col(touch))
            )
        return j.withColumn(column, F.coalesce(F.col("__new"), F.col(column))).drop("__old", "__new")

    changed = {table: remap(tables[table], pk, touched)}
    for child, fk in _referencing(specs, table):
        if child in tables and fk.on_update == "cascade":
            changed[child] = remap(changed.get(child, tables[child]), fk.column)
    final = m.select("old", F.when(F.col("blocked"), F.col("old")).otherwise(F.col("new")).alias("new"), "blocked")
    return changed, final

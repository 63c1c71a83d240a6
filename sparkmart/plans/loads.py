"""Layer loads: checked clean-layer publishing, quarantine reports and layer checks.

``load_clean_layer`` builds the 15 clean tables, tags every row with the first
integrity rule it breaks (parents first, so children of a held-back parent are held
back too), writes the checked rows to the shared work folder, and only then publishes
all tables with one commit.  Held-back rows go to a quarantine table, tagged with their
table and rule, in the same commit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from sparkmart.operators import integrity
from sparkmart.plans.clean import build_clean_layer
from sparkmart.plans.specs import CLEAN_ORDER, CLEAN_SPECS
from sparkmart.session import ensure_checkpoint_dir, new_work_path
from sparkmart.sources.raw import RawTables
from sparkmart.sources.store import VersionedStore, new_run_id
from sparkmart.spec import TableSpec

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "rule string, row string, table_name string"
STATUS = "row_status"
PUBLISHED = "published"
PUBLISHED_PART = f"{STATUS}={PUBLISHED}"


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows under ``path``, or an empty frame of ``schema`` when nothing was written."""
    if VersionedStore(spark, path).path_exists(path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def dependency_levels(specs: Mapping[str, TableSpec], order: Sequence[str]) -> list[list[str]]:
    """Group tables so every table comes after the tables its foreign keys point at.

    Tables of one level are independent of each other.
    """
    level: dict[str, int] = {}
    for name in order:
        parents = [fk.parent for fk in specs[name].foreign_keys if fk.parent in specs and fk.parent != name]
        level[name] = 1 + max((level[p] for p in parents), default=-1)
    return [[n for n in order if level[n] == k] for k in range(max(level.values()) + 1)]


def _flagged(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    flag = integrity.flag_violations_in_place if spec.has_long_texts else integrity.flag_violations
    return flag(df, spec, parents)


def check_layer(
    built: Mapping[str, DataFrame],
    store: VersionedStore,
    run_id: str,
    on_table_written: Callable[[str], None] | None = None,
    counts: dict[str, tuple[int, int]] | None = None,
) -> dict[str, DataFrame]:
    """Check and write every clean table of a run, parents first; return the published rows.

    Each table is written once, partitioned by ``row_status``: ``published`` for rows
    that pass, or the first rule a row breaks.  A child's foreign keys are tested
    against the parent's published rows as written, so children of held-back parents
    are held back too.  Tables of one dependency level are independent, so their Spark
    jobs are submitted together and share the cluster.  When ``counts`` is given, each
    table's published and held-back row counts are observed while it is written (no
    extra job) and stored there.
    """
    spark = store.spark
    published: dict[str, DataFrame] = {}

    def one(name: str) -> tuple[str, DataFrame]:
        spec = CLEAN_SPECS[name]
        parents = {fk.parent: published[fk.parent] for fk in spec.foreign_keys if fk.parent in published}
        flagged = _flagged(built[name], spec, parents)
        flagged = flagged.withColumn(STATUS, F.coalesce(F.col("__rule"), F.lit(PUBLISHED))).drop("__rule")
        seen = Observation(f"rows_{name}")
        flagged = flagged.observe(
            seen,
            F.count_if(F.col(STATUS) == PUBLISHED).alias("published"),
            F.count_if(F.col(STATUS) != PUBLISHED).alias("held"),
        )
        store.write(name, flagged, run_id, partition_by=[STATUS])
        if counts is not None:
            got = seen.get
            counts[name] = (int(got["published"]), int(got["held"]))
        if on_table_written:
            on_table_written(name)
        return name, _read_or_empty(spark, f"{store.path(name, run_id)}/{PUBLISHED_PART}", spec.schema)

    for level in dependency_levels(CLEAN_SPECS, CLEAN_ORDER):
        # A table's parents were built at an earlier level, so the tables of one level
        # (including any small eager jobs their build runs) proceed independently.
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            for name, df in pool.map(one, level):
                published[name] = df
    return published


def load_clean_layer(
    spark: SparkSession,
    raw_dir: str,
    target: str,
    on_table_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build, check and publish the clean layer under ``target``.

    Phase one checks every table, parents first, and stages the tagged rows in the shared
    work folder; nothing under ``target`` is touched.  Phase two writes each table's
    published rows and the held-back rows (with their table and rule) to a new run
    folder under ``target``, parents first, and makes them visible with one commit.  A
    stop at any point leaves the previously committed layer as it was, and running again
    publishes a complete new layer exactly once.  Returns (table_name, published_rows,
    quarantined_rows) per clean table.
    """
    raw = RawTables(spark, raw_dir)
    staging = VersionedStore(spark, new_work_path(spark, "clean-staging"))
    stage_id = new_run_id()
    counts: dict[str, tuple[int, int]] = {}
    check_layer(build_clean_layer(raw, whole_rows=True), staging, stage_id, counts=counts)

    store = VersionedStore(spark, target)
    run_id = new_run_id()
    # A partitioned write of no rows leaves no file, so the schema is declared, not inferred.
    staged = {
        name: spark.read.schema(StructType([*CLEAN_SPECS[name].schema.fields, StructField(STATUS, StringType())])).parquet(
            staging.path(name, stage_id)
        )
        for name in CLEAN_ORDER
    }

    def publish(name: str) -> None:
        store.write(name, staged[name].where(F.col(STATUS) == PUBLISHED).drop(STATUS), run_id)
        if on_table_published:
            on_table_published(name)

    for level in dependency_levels(CLEAN_SPECS, CLEAN_ORDER):
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            list(pool.map(publish, level))
    held = [
        staged[name].where(F.col(STATUS) != PUBLISHED).select(
            F.lit(name).alias("table_name"), F.col(STATUS).alias("rule"),
            F.to_json(F.struct(*[c for c in staged[name].columns if c != STATUS])).alias("row"),
        )
        for name in CLEAN_ORDER
    ]
    quarantine = held[0]
    for h in held[1:]:
        quarantine = quarantine.unionByName(h)
    store.write(QUARANTINE, quarantine, run_id, partition_by=["table_name"])
    store.commit(run_id, [*CLEAN_ORDER, QUARANTINE], {"layer": "clean", "checked": stage_id})
    rows = [(n, counts[n][0], counts[n][1]) for n in CLEAN_ORDER]
    return _summary(spark, rows, "table_name string, published_rows long, quarantined_rows long")


def quarantine_report(spark: SparkSession, target: str) -> DataFrame:
    """(table_name, rule, row_count) over the committed quarantine table."""
    q = VersionedStore(spark, target).read(QUARANTINE, QUARANTINE_SCHEMA)
    return q.groupBy("table_name", "rule").agg(F.count("*").alias("row_count"))


def quarantined_rows(spark: SparkSession, target: str) -> DataFrame:
    """The committed held-back rows: table, rule and the row as JSON."""
    return VersionedStore(spark, target).read(QUARANTINE, QUARANTINE_SCHEMA)


def quarantine_clean_layer(spark: SparkSession, raw_dir: str, target: str) -> DataFrame:
    load_clean_layer(spark, raw_dir, target)
    return quarantine_report(spark, target)


def published_layer(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    store = VersionedStore(spark, target)
    return {n: store.read(n, CLEAN_SPECS[n].schema) for n in CLEAN_ORDER}


# ---------------------------------------------------------------------------- layer checks


def check_primary_keys(built: dict[str, DataFrame]) -> DataFrame:
    frames = [integrity.check_primary_key(built[n], CLEAN_SPECS[n]) for n in CLEAN_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(built: dict[str, DataFrame]) -> DataFrame:
    frames = [integrity.check_not_null(built[n], CLEAN_SPECS[n]) for n in CLEAN_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_domains(built: dict[str, DataFrame]) -> DataFrame:
    frames = [integrity.check_domains(built[n], CLEAN_SPECS[n]) for n in CLEAN_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_foreign_keys(built: dict[str, DataFrame]) -> DataFrame:
    return integrity.check_foreign_keys(built, CLEAN_SPECS)


def run_check_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return check_primary_keys(build_clean_layer(RawTables(spark, raw_dir)))


def run_check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return check_not_null(build_clean_layer(RawTables(spark, raw_dir)))


def run_check_domains(spark: SparkSession, raw_dir: str) -> DataFrame:
    return check_domains(build_clean_layer(RawTables(spark, raw_dir)))


def run_check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return check_foreign_keys(build_clean_layer(RawTables(spark, raw_dir)))


def run_load_clean_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the clean layer into a fresh folder under the shared work root."""
    return load_clean_layer(spark, raw_dir, new_work_path(spark, "clean-layer"))


def run_quarantine_clean_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quarantine_clean_layer(spark, raw_dir, new_work_path(spark, "clean-layer"))


def published_clean_layer(raw: RawTables, materialize_to: str | None = None) -> Mapping[str, DataFrame]:
    """The clean layer as a load publishes it: built, checked, held-back rows removed.

    With ``materialize_to`` the checked tables are written there first (a load, where
    every table feeds several consumers); without it the result stays a lazy plan,
    which suits a single downstream query.
    """
    built = build_clean_layer(raw, whole_rows=materialize_to is not None)
    if materialize_to:
        spark = raw.spark
        return check_layer(built, VersionedStore(spark, materialize_to), new_run_id())
    return PublishedLayer(built)


class PublishedLayer(Mapping):
    """Lazy published clean tables: each checked on first use against its published parents.

    A child's foreign-key check needs only its parents' published keys, so for tables
    that others reference (users, badges, posts, tags) the narrow key column is
    checkpointed to the shared folder once.  Each child then joins a materialized key
    set instead of repeating the parent's own checks, and the wide rows (post bodies)
    are never copied.
    """

    def __init__(self, built: Mapping[str, DataFrame], materialize_parents: bool = True):
        self.built = built
        self.materialize_parents = materialize_parents
        self._tables: dict[str, DataFrame] = {}
        self._keys: dict[str, DataFrame] = {}
        self._parents = {
            fk.parent for spec in CLEAN_SPECS.values() for fk in spec.foreign_keys
        } - {"post_types", "vote_types", "post_link_types", "post_history_types"}

    def keys(self, name: str) -> DataFrame:
        """The published primary-key values of ``name`` (checkpointed for referenced tables)."""
        if name not in self._keys:
            keys = self[name].select(*CLEAN_SPECS[name].primary_key)
            if self.materialize_parents and name in self._parents:
                ensure_checkpoint_dir(keys.sparkSession)
                keys = keys.checkpoint(eager=True)
            self._keys[name] = keys
        return self._keys[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            spec = CLEAN_SPECS[name]
            parents = {fk.parent: self.keys(fk.parent) for fk in spec.foreign_keys}
            flagged = _flagged(self.built[name], spec, parents)
            self._tables[name] = flagged.where(F.col("__rule").isNull()).drop("__rule")
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(CLEAN_ORDER)

    def __len__(self) -> int:
        return len(CLEAN_ORDER)


# ---------------------------------------------------------------------------- reference SQL
# The layer checks restated over the clean-table statements of ``clean`` (DuckDB dialect).


def _clean_ctes() -> str:
    from sparkmart.plans import clean as C

    sql = {
        "users": C.CLEAN_USERS_SQL, "badges": C.CLEAN_BADGES_SQL, "users_badges": C.CLEAN_USERS_BADGES_SQL,
        "post_types": C.CLEAN_POST_TYPES_SQL, "posts": C.CLEAN_POSTS_SQL,
        "posts_answers": C.CLEAN_POSTS_ANSWERS_SQL, "comments": C.CLEAN_COMMENTS_SQL, "tags": C.CLEAN_TAGS_SQL,
        "posts_tags": C.CLEAN_POSTS_TAGS_SQL, "vote_types": C.CLEAN_VOTE_TYPES_SQL, "votes": C.CLEAN_VOTES_SQL,
        "post_link_types": C.CLEAN_POST_LINK_TYPES_SQL, "post_links": C.CLEAN_POST_LINKS_SQL,
        "post_history_types": C.CLEAN_POST_HISTORY_TYPES_SQL, "post_histories": C.CLEAN_POST_HISTORIES_SQL,
    }
    return ",\n".join(f"c_{n} AS ({q})" for n, q in sql.items())


def _check_not_null_sql() -> str:
    parts = [
        f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS null_count FROM c_{n} WHERE {c} IS NULL"
        for n in CLEAN_ORDER
        for c in CLEAN_SPECS[n].not_null
    ]
    return f"WITH {_clean_ctes()}\nSELECT * FROM ({' UNION ALL '.join(parts)}) WHERE null_count > 0"


def _check_domains_sql() -> str:
    parts = [
        f"SELECT '{n}' AS table_name, '{c}' AS column_name, {k}::INTEGER AS max_length, "
        f"count(*) FILTER (WHERE length({c}) > {k})::BIGINT AS violations, max(length({c}))::INTEGER AS longest "
        f"FROM c_{n}"
        for n in CLEAN_ORDER
        for c, k in CLEAN_SPECS[n].lengths.items()
    ]
    return f"WITH {_clean_ctes()}\nSELECT * FROM ({' UNION ALL '.join(parts)}) WHERE violations > 0"


def _check_foreign_keys_sql() -> str:
    parts = [
        f"SELECT '{n}' AS table_name, '{fk.column}' AS column_name, '{fk.parent}' AS parent_table, "
        f"count(*)::BIGINT AS orphan_count FROM c_{n} WHERE {fk.column} IS NOT NULL "
        f"AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM c_{fk.parent} WHERE {fk.parent_column} IS NOT NULL)"
        for n in CLEAN_ORDER
        for fk in CLEAN_SPECS[n].foreign_keys
    ]
    return f"WITH {_clean_ctes()}\nSELECT * FROM ({' UNION ALL '.join(parts)}) WHERE orphan_count > 0"


def _check_primary_keys_sql() -> str:
    parts = []
    for n in CLEAN_ORDER:
        pk = CLEAN_SPECS[n].primary_key
        text = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in pk)
        parts.append(
            f"SELECT '{n}' AS table_name, {text} AS key_value, count(*)::BIGINT AS occurrences "
            f"FROM c_{n} GROUP BY {', '.join(pk)} HAVING count(*) > 1"
        )
    return f"WITH {_clean_ctes()}\nSELECT * FROM ({' UNION ALL '.join(parts)})"


CHECK_NOT_NULL_SQL = _check_not_null_sql()
CHECK_DOMAINS_SQL = _check_domains_sql()
CHECK_FOREIGN_KEYS_SQL = _check_foreign_keys_sql()
CHECK_PRIMARY_KEYS_SQL = _check_primary_keys_sql()


def published_ctes_sql() -> str:
    """CTEs ``f_<table>`` (built rows with their first broken rule) and ``p_<table>`` (published)."""
    parts = [_clean_ctes()]
    for n in CLEAN_ORDER:
        spec = CLEAN_SPECS[n]
        pk = ", ".join(spec.primary_key)
        nulls = " OR ".join(f"{c} IS NULL" for c in spec.not_null) or "FALSE"
        longs = " OR ".join(f"length({c}) > {k}" for c, k in spec.lengths.items()) or "FALSE"
        orphans = " OR ".join(
            f"({fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM p_{fk.parent}))"
            for fk in spec.foreign_keys
        ) or "FALSE"
        parts.append(
            f"f_{n} AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY {pk}) > 1 THEN 'primary_key' "
            f"WHEN {nulls} THEN 'not_null' WHEN {longs} THEN 'domain' WHEN {orphans} THEN 'foreign_key' "
            f"END AS rule FROM c_{n})"
        )
        parts.append(f"p_{n} AS (SELECT * EXCLUDE (rule) FROM f_{n} WHERE rule IS NULL)")
    return ",\n".join(parts)


def _load_clean_layer_sql() -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) FILTER (WHERE rule IS NULL)::BIGINT AS published_rows, "
        f"count(*) FILTER (WHERE rule IS NOT NULL)::BIGINT AS quarantined_rows FROM f_{n}"
        for n in CLEAN_ORDER
    )
    return f"WITH {published_ctes_sql()}\nSELECT * FROM ({rows})"


def _quarantine_clean_layer_sql() -> str:
    rows = " UNION ALL ".join(f"SELECT '{n}' AS table_name, rule FROM f_{n} WHERE rule IS NOT NULL" for n in CLEAN_ORDER)
    return f"WITH {published_ctes_sql()}\nSELECT table_name, rule, count(*)::BIGINT AS row_count FROM ({rows}) GROUP BY 1, 2"


def published_times_sql() -> str:
    """Every non-NULL time of the published clean layer, as one column ``t`` (with its CTEs)."""
    from pyspark.sql.types import TimestampType

    cols = [
        f"SELECT {f.name} AS t FROM p_{n}"
        for n in CLEAN_ORDER
        for f in CLEAN_SPECS[n].schema.fields
        if isinstance(f.dataType, TimestampType)
    ]
    return f"WITH {published_ctes_sql()},\nlayer_times AS (SELECT t FROM ({' UNION ALL '.join(cols)}) WHERE t IS NOT NULL)"


LOAD_CLEAN_LAYER_SQL = _load_clean_layer_sql()
QUARANTINE_CLEAN_LAYER_SQL = _quarantine_clean_layer_sql()

"""Jobs that copy, profile, create, refresh and maintain stored layers.

All writes go through ``VersionedStore``: each run writes new folders and becomes
visible with one commit marker, so a rerun after a stop never doubles or mixes data,
and a job never writes over a table it is reading.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators import integrity
from sparkmart.plans.clean import clean_posts
from sparkmart.plans.loads import load_clean_layer, published_layer
from sparkmart.plans.specs import CLEAN_ORDER, CLEAN_SPECS, WAREHOUSE_ORDER, WAREHOUSE_SPECS
from sparkmart.plans.warehouse import activity_month_key, build_warehouse, in_months
from sparkmart.session import new_work_path
from sparkmart.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables, read_raw_table
from sparkmart.sources.store import VersionedStore, new_run_id, refresh_layer


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _counts(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of several tables in one job."""
    return _union_all(
        [df.groupBy().agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
         for n, df in frames.items()]
    )


# ---------------------------------------------------------------------------- replication


def replicate_raw_tables(spark: SparkSession, raw_dir: str, target: str) -> DataFrame:
    """Copy the eight raw tables unchanged into ``target``, replacing any earlier copy.

    Every table of the run is written first and committed together; the returned
    counts are read from the committed copies.
    """
    refresh_layer(spark, {n: read_raw_table(spark, raw_dir, n) for n in RAW_TABLES}, target, RAW_TABLES)
    store = VersionedStore(spark, target)
    return _counts(spark, {n: store.read(n) for n in RAW_TABLES})


def run_replicate_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return replicate_raw_tables(spark, raw_dir, new_work_path(spark, "raw-copy"))


# ---------------------------------------------------------------------------- profiling


def profile_table(df: DataFrame, table: str, id_column: str = "Id") -> DataFrame:
    """(table_name, column_name, ordinal, row_count, null_count, distinct_count, repeated_ids).

    One aggregate pass per table for rows, NULLs and exact distinct values; repeated
    ids come from a partially aggregated count by id.
    """
    cols = df.columns
    aggs = [F.count("*").alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
    stats = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                    F.col(f"n{i}").cast("long").alias("null_count"), F.col(f"d{i}").cast("long").alias("distinct_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    per_column = stats.select(F.col("__rows").cast("long").alias("row_count"), rows.alias("s")).select(
        "row_count", "s.*"
    )
    repeated = (
        df.groupBy(id_column).agg(F.count("*").alias("__k")).where(F.col("__k") > 1)
        .agg(F.count("*").cast("long").alias("repeated_ids"))
        .select(F.lit(id_column).alias("column_name"), "repeated_ids")
    )
    j = per_column.join(repeated, "column_name", "left")
    return j.select(
        F.lit(table).alias("table_name"), "column_name", "ordinal", "row_count", "null_count", "distinct_count",
        F.coalesce("repeated_ids", F.lit(0)).cast("long").alias("repeated_ids"),
    )


def validate_raw_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Column profiles of all eight raw tables, before any cleaning."""
    raw = RawTables(spark, raw_dir)
    return _union_all([profile_table(raw[t], t) for t in RAW_TABLES])


# ---------------------------------------------------------------------------- warehouse


def warehouse_columns() -> list[tuple]:
    """(table, column, ordinal, nullable, Spark type) of every declared warehouse column."""
    rows = []
    for name in WAREHOUSE_ORDER:
        spec = WAREHOUSE_SPECS[name]
        required = set(spec.not_null)
        for i, f in enumerate(spec.schema.fields):
            rows.append((name, f.name, i + 1, f.name not in required, f.dataType.simpleString()))
    return rows


def create_warehouse_tables(spark: SparkSession, target: str) -> DataFrame:
    """Create the 12 warehouse tables empty, with declared columns, replacing existing ones."""
    empty = {n: spark.createDataFrame([], WAREHOUSE_SPECS[n].ddl_schema()) for n in WAREHOUSE_ORDER}
    refresh_layer(spark, empty, target, WAREHOUSE_ORDER)
    store = VersionedStore(spark, target)
    for name in WAREHOUSE_ORDER:
        written = store.read(name).schema
        if [(f.name, f.dataType) for f in written.fields] != [
            (f.name, f.dataType) for f in WAREHOUSE_SPECS[name].schema.fields
        ]:
            raise RuntimeError(f"{name} was not created with its declared columns")
    return spark.createDataFrame(
        warehouse_columns(), "table_name string, column_name string, ordinal int, nullable boolean, data_type string"
    )


ACTIVITY_PARTITION = "activity_month_key"


def load_warehouse(spark: SparkSession, layer: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Fill the 12 warehouse tables from a published clean layer with a full refresh.

    Dimensions are built and staged in the shared work folder first, and facts are built
    from the staged dimensions.  Keys and foreign keys of all 12 tables are checked on
    the staged data; only then are the tables written to ``target`` (dimensions before
    facts, the activity fact partitioned by activity month) and committed together.  A
    violation raises before anything is written to ``target``.
    """
    from sparkmart.plans import warehouse as W

    staging = VersionedStore(spark, new_work_path(spark, "warehouse-staging"))
    stage_id = new_run_id()
    plans = build_warehouse(layer)
    staged: dict[str, DataFrame] = {}

    def stage(wave: dict) -> None:
        # Tables of one wave are independent; their Spark jobs run side by side.
        def one(item):
            name, build = item
            staging.write(name, build(), stage_id)
            return name, spark.read.parquet(staging.path(name, stage_id))

        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            staged.update(dict(pool.map(one, wave.items())))

    stage({n: (lambda n=n: plans[n]) for n in (
        "date_dim", "time_dim", "user_demographic_dim", "user_dim", "post_dim", "tag_dim", "user_activity_type_dim")})
    stage({
        "month_dim": lambda: W.month_dim(staged["date_dim"]),
        "question_post_tag_bridge": lambda: W.question_post_tag_bridge(layer["posts_tags"], staged["post_dim"], staged["tag_dim"]),
        "user_activities_fact": lambda: W.user_activities_fact(layer["posts"], layer["votes"], staged["user_dim"], staged["post_dim"]),
        "question_post_life_cycle_fact": lambda: W.question_post_life_cycle_fact(layer, staged["user_dim"], staged["post_dim"]),
    })
    stage({"monthly_activities_fact": lambda: W.monthly_activities_fact(staged["user_activities_fact"])})

    violations = _union_all(
        [
            integrity.check_primary_key(staged[n], WAREHOUSE_SPECS[n]).select(
                "table_name", F.lit("primary_key").alias("rule"), F.col("key_value").alias("detail")
            )
            for n in WAREHOUSE_ORDER
        ]
        + [
            integrity.check_foreign_keys(staged, WAREHOUSE_SPECS).select(
                "table_name", F.lit("foreign_key").alias("rule"), F.col("column_name").alias("detail")
            )
        ]
    ).limit(20).collect()
    if violations:
        raise ValueError(f"warehouse not published; violations: {violations}")

    store = VersionedStore(spark, target)
    run_id = new_run_id()

    def publish(name: str) -> None:
        df = staged[name]
        if name == "user_activities_fact":
            df = df.withColumn(ACTIVITY_PARTITION, activity_month_key(F.col("activity_date_key")))
            store.write(name, in_months(df, ACTIVITY_PARTITION), run_id, partition_by=[ACTIVITY_PARTITION])
        else:
            store.write(name, df, run_id)

    facts = ["user_activities_fact", "monthly_activities_fact", "question_post_life_cycle_fact"]
    for wave in ([n for n in WAREHOUSE_ORDER if n not in facts], facts):
        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            list(pool.map(publish, wave))
    store.commit(run_id, WAREHOUSE_ORDER)
    return _counts(spark, {n: store.read(n, staged[n].schema) for n in WAREHOUSE_ORDER})


def run_load_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the clean layer, then the warehouse from it, into fresh work folders."""
    clean_target = new_work_path(spark, "clean-layer")
    load_clean_layer(spark, raw_dir, clean_target)
    return load_warehouse(spark, published_layer(spark, clean_target), new_work_path(spark, "warehouse"))


# ---------------------------------------------------------------------------- upsert


def upsert_clean_posts(spark: SparkSession, target: str, batch_raw_posts: DataFrame) -> DataFrame:
    """Merge a batch of raw posts into the stored clean posts table by post id.

    A post in the batch replaces the stored row, a new post is added, other rows stay;
    batch posts of other types are ignored.  The merged table is committed as the new
    version, so applying the same batch again yields the same table.
    """
    store = VersionedStore(spark, target)
    batch = clean_posts(batch_raw_posts).dropDuplicates(["post_id"])

    def merge(version: int) -> None:
        merged = store.read("posts").join(batch.select("post_id"), "post_id", "left_anti").unionByName(batch)
        run_id = new_run_id()
        store.write("posts", merged, run_id)
        store.commit(run_id, ["posts"], {"merge": "posts"}, seen=version)

    store.update(merge)
    return store.read("posts")


# ---------------------------------------------------------------------------- monthly increments


class MonthlyActivityCounts:
    """Monthly activity counts stored by month, refreshed one batch of activities at a time.

    Applying a batch rewrites only the months the batch touches (as new month folders
    of the batch's run) and records the batch id in the commit, so a batch that was
    already applied is ignored.  The current state of a month is its folder from the
    newest commit that touched it.
    """

    KEYS = ("user_id", "month", "activity_type")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedStore(spark, root)

    @staticmethod
    def count(activities: DataFrame) -> DataFrame:
        from sparkmart.functions import utc_month_label

        a = activities.where(F.col("activity_time").isNotNull())
        return a.groupBy("user_id", utc_month_label("activity_time").alias("month"), "activity_type").agg(
            F.count("*").alias("activities")
        )

    def applied(self) -> set[str]:
        return {c["info"].get("batch_id") for c in self.store.commits()}

    def _month_sources(self) -> dict[str, str]:
        latest: dict[str, str] = {}
        for c in self.store.commits():
            for m in c["info"].get("months", []):
                latest[m] = c["run_id"]
        return latest

    def current(self) -> DataFrame:
        by_run: dict[str, list[str]] = {}
        for m, run in self._month_sources().items():
            by_run.setdefault(run, []).append(m)
        schema = "user_id long, month string, activity_type string, activities long"
        if not by_run:
            return self.spark.createDataFrame([], schema)
        parts = []
        for run, months in sorted(by_run.items()):
            base = self.store.path("counts", run)
            parts.append(
                self.spark.read.option("basePath", base).parquet(*[f"{base}/month={m}" for m in months])
                .select("user_id", "month", "activity_type", "activities")
            )
        return _union_all(parts)

    def apply(self, batch_id: str, activities: DataFrame) -> bool:
        """Fold a batch into the counts; returns False when the batch was applied before."""
        return self.store.update(lambda version: self._apply(batch_id, activities, version))

    def _apply(self, batch_id: str, activities: DataFrame, version: int) -> bool:
        if batch_id in self.applied():
            return False
        delta = self.count(activities)
        # The touched months are few (one row each), so listing them on the driver is bounded.
        months = sorted(r["month"] for r in delta.select("month").distinct().collect())
        if not months:
            return False
        old = self.current().where(F.col("month").isin(months))
        merged = old.unionByName(delta).groupBy(*self.KEYS).agg(F.sum("activities").cast("long").alias("activities"))
        run_id = new_run_id()
        self.store.write("counts", merged, run_id, partition_by=["month"])
        self.store.commit(run_id, ["counts"], {"batch_id": batch_id, "months": months}, seen=version)
        return True


# ---------------------------------------------------------------------------- defaults


def with_declared_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Supply the clean table's declared defaults for columns absent from ``df``."""
    return integrity.apply_defaults(df, CLEAN_SPECS[table], as_of)


# ---------------------------------------------------------------------------- deletes and re-keys

USER_CHILDREN = ("users_badges", "votes", "comments", "post_histories")


def propagate_user_deletes(spark: SparkSession, clean_root: str, user_ids: DataFrame) -> DataFrame:
    """Delete users from a published clean layer, cascading, nulling or blocking per the rules.

    The changed tables are committed as a new run of the same store (new folders), never
    written over the files being read.  Returns per table the deleted and nulled rows,
    and on the users row the number of blocked requested users.
    """
    store = VersionedStore(spark, clean_root)
    tables = {n: store.read(n) for n in CLEAN_ORDER}
    changed, blocked, effects = integrity.propagate_deletes(tables, CLEAN_SPECS, "users", user_ids)
    run_id = new_run_id()
    work = {}
    for name in ("users", *USER_CHILDREN):
        store.write(name, changed[name], run_id)
        work[name] = store.path(name, run_id)
    blocked_n = blocked.count()
    rows = []
    for name in ("users", *USER_CHILDREN):
        e = effects.get(name, {})
        deleted = e["deleted"].count() if "deleted" in e else 0
        nulled = e["nulled"].count() if "nulled" in e else 0
        rows.append((name, int(deleted), int(nulled), int(blocked_n) if name == "users" else 0))
    store.commit(run_id, ["users", *USER_CHILDREN], {"delete": "users"})
    return spark.createDataFrame(rows, "table_name string, deleted_rows long, nulled_rows long, blocked_users long")


def propagate_user_key_updates(spark: SparkSession, clean_root: str, mapping: DataFrame) -> DataFrame:
    """Re-key users by ``mapping`` (old, new) in a published clean layer.

    Returns one row per mapped user: old and resulting id, whether a blocking reference
    kept the old id, and how many child rows changed their user_id.
    """
    store = VersionedStore(spark, clean_root)
    tables = {n: store.read(n) for n in CLEAN_ORDER}
    changed, final = integrity.propagate_key_updates(tables, CLEAN_SPECS, "users", mapping)
    run_id = new_run_id()
    names = ["users", *[n for n in USER_CHILDREN if n in changed]]
    for name in names:
        store.write(name, changed[name], run_id)
    store.commit(run_id, names, {"rekey": "users"})
    moved = _union_all(
        [
            tables[n].where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("old")).agg(F.count("*").alias("n"))
            for n in USER_CHILDREN
        ]
    ).groupBy("old").agg(F.sum("n").alias("n"))
    out = final.join(moved, "old", "left").select(
        F.col("old").alias("old_user_id"), F.col("new").alias("new_user_id"), "blocked",
        F.when(F.col("blocked"), F.lit(0)).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("moved_rows"),
    )
    return out


def propagate_tag_key_updates(spark: SparkSession, clean_root: str, mapping: DataFrame) -> DataFrame:
    """Re-key tags by ``mapping`` (old, new); posts_tags follows.  Returns the new posts_tags."""
    store = VersionedStore(spark, clean_root)
    tables = {n: store.read(n) for n in ("tags", "posts_tags")}
    changed, _ = integrity.propagate_key_updates(tables, CLEAN_SPECS, "tags", mapping)
    run_id = new_run_id()
    for name in ("tags", "posts_tags"):
        store.write(name, changed[name], run_id)
    store.commit(run_id, ["tags", "posts_tags"], {"rekey": "tags"})
    return store.read("posts_tags")


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables for the profiling, copy and creation jobs.


def _validate_raw_exports_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        for i, f in enumerate(RAW_SCHEMAS[t].fields):
            rep = (
                f"(SELECT count(*) FROM (SELECT Id FROM {t} GROUP BY Id HAVING count(*) > 1))"
                if f.name == "Id" else "0"
            )
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1}::INTEGER AS ordinal, "
                f"count(*)::BIGINT AS row_count, (count(*) - count({f.name}))::BIGINT AS null_count, "
                f"count(DISTINCT {f.name})::BIGINT AS distinct_count, ({rep})::BIGINT AS repeated_ids FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def _replicate_raw_tables_sql() -> str:
    return "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in RAW_TABLES)


def _create_warehouse_tables_sql() -> str:
    rows = ", ".join(
        f"('{t}', '{c}', {o}, {'true' if n else 'false'}, '{d}')" for t, c, o, n, d in warehouse_columns()
    )
    return (
        "SELECT col0 AS table_name, col1 AS column_name, col2::INTEGER AS ordinal, col3 AS nullable, "
        f"col4 AS data_type FROM (VALUES {rows})"
    )


VALIDATE_RAW_EXPORTS_SQL = _validate_raw_exports_sql()
REPLICATE_RAW_TABLES_SQL = _replicate_raw_tables_sql()
CREATE_WAREHOUSE_TABLES_SQL = _create_warehouse_tables_sql()

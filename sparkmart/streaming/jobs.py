"""Streaming versions of the incremental jobs.

Sources are folders of Parquet files read with ``readStream``; progress lives in a
checkpoint folder, so a stopped job resumes where it left off.  Append-only results go
to Spark's file sink, which commits each micro-batch exactly once.  Results that change
(counts, current tags) are kept as state by Spark and merged into a versioned target
per micro-batch, rewriting only the partitions (months or key buckets) the batch
touches; every merge records its batch id, so a batch replayed after a restart is
applied once.

No job uses a watermark: rows may arrive arbitrarily late and none may be dropped, so
state keeps every key.  On a cluster, configure the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) to keep that state off the heap.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkmart.functions import date_to_utc, naive_to_utc, parse_tag_list, utc_month_label
from sparkmart.plans.analytics import POST_ACTIVITY_TYPES, VOTE_ACTIVITY_TYPES, code_names
from sparkmart.plans.clean import clean_comments, current_tag_revisions
from sparkmart.plans.specs import CLEAN_SPECS
from sparkmart.session import ensure_checkpoint_dir
from sparkmart.sources.raw import RAW_SCHEMAS, canonical_name
from sparkmart.sources.store import VersionedStore, new_run_id
from sparkmart.spec import schema_of

ACTIVITY_SCHEMA = schema_of(
    "activity_type string, activity_id long, user_id long, post_id long, activity_time timestamp"
)


def read_raw_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A raw table arriving as Parquet files in ``folder``, with its declared schema."""
    schema = RAW_SCHEMAS[canonical_name(table)]
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _append(df: DataFrame, target: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.queryName(name).format("parquet").option("path", target)
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    )


def _null_safe_anti(current: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    k = keys_df.select(*[F.col(c).alias(f"__k_{c}") for c in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [current[c].eqNullSafe(k[f"__k_{c}"]) for c in keys])
    return current.join(k, cond, "left_anti")


class MergedTable:
    """A versioned table that micro-batches upsert into, each batch applied exactly once.

    Rows are grouped into partitions by ``part`` (a column expression over the row, such
    as a month or a hash bucket of the key).  A batch rewrites only the partitions it
    touches, as new folders of its own run; the current state of a partition is its
    folder from the newest commit that touched it.  So a batch costs in proportion to
    the partitions it changes, not to the whole table.
    """

    PART = "__part"

    def __init__(self, spark: SparkSession, root: str, table: str, schema: StructType, part):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.table = table
        self.schema = schema
        self.part = part

    def applied(self, query: str, batch_id: int) -> bool:
        """Micro-batches arrive in increasing id order, so only the newest merge matters."""
        last = self.store.latest_commit()
        if last is None or last["info"].get("query") != query:
            return False
        return int(last["info"]["batch_id"]) >= batch_id

    def _sources(self) -> dict[str, str]:
        latest: dict[str, str] = {}
        for c in self.store.commits():
            for p in c["info"].get("parts", []):
                latest[p] = c["run_id"]
        return latest

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """Current rows, optionally only of the listed partitions."""
        by_run: dict[str, list[str]] = {}
        for p, run in self._sources().items():
            if parts is None or p in parts:
                by_run.setdefault(run, []).append(p)
        frames = []
        for run, ps in sorted(by_run.items()):
            base = self.store.path(self.table, run)
            # A touched partition left without rows has no folder: it is now empty.
            paths = [f"{base}/{self.PART}={p}" for p in ps]
            paths = [q for q in paths if self.store.path_exists(q)]
            if paths:
                frames.append(
                    self.spark.read.schema(self.schema).option("basePath", base).parquet(*paths)
                    .select(*self.schema.names)
                )
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        return reduce(lambda a, b: a.unionByName(b), frames)

    def upsert(
        self, new_rows: DataFrame, replaced_keys: DataFrame, keys: Sequence[str], query: str, batch_id: int
    ) -> None:
        """Remove current rows whose ``keys`` appear in ``replaced_keys``, add ``new_rows``.

        A micro-batch that was already merged (replayed after a restart) is skipped.
        """
        if self.applied(query, batch_id):
            return
        part_of_key = self.part
        # The touched partitions are few per batch (months or buckets), so they are listed.
        touched = sorted(
            str(r[0]) for r in replaced_keys.select(part_of_key.cast("string")).distinct().collect()
        )
        current = self.read(touched)
        merged = _null_safe_anti(current, replaced_keys, keys).unionByName(new_rows.select(*self.schema.names))
        run_id = new_run_id()
        # Each partition's rows meet in few tasks first; else every task writes a file for every partition.
        gathered = merged.withColumn(self.PART, part_of_key.cast("string")).hint("rebalance", self.PART)
        self.store.write(self.table, gathered, run_id, partition_by=[self.PART])
        self.store.commit(run_id, [self.table], {"query": query, "batch_id": batch_id, "parts": touched})


def key_bucket(column: str, buckets: int = 64):
    """A hash bucket of a key column, for partitioning merged tables."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets))


def _merge_updates(
    df: DataFrame, target: MergedTable, keys: Sequence[str], checkpoint: str, name: str, transform=None
) -> StreamingQuery:
    """Run an update-mode aggregation, upserting each micro-batch's changed groups.

    An upsert reads its batch several times, so the batch is kept, where no lost executor can take
    it along: the state is updated once.
    """
    ensure_checkpoint_dir(df.sparkSession)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        target.upsert(transform(batch) if transform else batch, batch.select(*keys), keys, name, batch_id)

    return (
        df.writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(apply).trigger(availableNow=True).start()
    )


# ---------------------------------------------------------------------------- jobs


def dedup_votes(votes: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep each vote id once across all batches and restarts (seen ids live in state)."""
    return _append(votes.dropDuplicates(["Id"]), target, checkpoint, "dedup_votes")


def clean_comments_stream(comments: DataFrame, posts: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Clean comments as they arrive; ``posts`` is the static raw posts table."""
    return _append(clean_comments(comments, posts), target, checkpoint, "clean_comments")


def user_activities_stream(posts: DataFrame, votes: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """One activity per question or answer, and per distinct qualifying vote on one.

    Votes are joined to the post stream, so a vote waits in state until its post has
    arrived; repeated votes are dropped first.
    """
    kept = posts.where(F.col("PostTypeId").isin(1, 2))
    post_acts = kept.select(
        code_names("PostTypeId", POST_ACTIVITY_TYPES).alias("activity_type"), F.col("Id").alias("activity_id"),
        F.col("OwnerUserId").alias("user_id"), F.col("Id").alias("post_id"),
        naive_to_utc("CreaionDate").alias("activity_time"),
    )
    v = votes.where(F.col("VoteTypeId").isin(*VOTE_ACTIVITY_TYPES)).dropDuplicates(["Id"])
    ids = kept.select(F.col("Id").alias("__pid"))
    matched = v.join(ids, v["PostId"] == ids["__pid"], "inner")
    vote_acts = matched.select(
        code_names("VoteTypeId", VOTE_ACTIVITY_TYPES).alias("activity_type"), F.col("Id").alias("activity_id"),
        F.col("UserId").alias("user_id"), F.col("PostId").alias("post_id"),
        date_to_utc("CreationDate").alias("activity_time"),
    )
    return _append(post_acts.unionByName(vote_acts), target, checkpoint, "user_activities")


MONTHLY_COUNTS_SCHEMA = schema_of("user_id long, month string, activity_type string, activities long")


def monthly_activity_counts_stream(activities: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Running activity counts per (user, UTC month, type), upserted as groups change."""
    counts = (
        activities.where(F.col("activity_time").isNotNull())
        .groupBy("user_id", utc_month_label("activity_time").alias("month"), "activity_type")
        .agg(F.count("*").alias("activities"))
    )
    target = MergedTable(activities.sparkSession, root, "monthly_activity_counts", MONTHLY_COUNTS_SCHEMA, F.col("month"))
    return _merge_updates(counts, target, ["user_id", "month", "activity_type"], checkpoint, "monthly_counts")


FIRST_ANSWER_SCHEMA = schema_of("question_id long, answers long, first_answer_time timestamp")


def question_first_answer_stream(posts: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Per question id: answers so far and the earliest answer time."""
    agg = (
        posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
        .groupBy(F.col("ParentId").alias("question_id"))
        .agg(F.count("*").alias("answers"), F.min("CreaionDate").alias("first_at"))
    )
    target = MergedTable(posts.sparkSession, root, "question_first_answer", FIRST_ANSWER_SCHEMA, key_bucket("question_id"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("question_id", "answers", naive_to_utc("first_at").alias("first_answer_time"))

    return _merge_updates(agg, target, ["question_id"], checkpoint, "question_first_answer", shape)


DAILY_VOTES_SCHEMA = schema_of("day date, vote_type_id int, votes long")


def daily_votes_by_type_stream(votes: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Distinct votes per day and type; a late vote updates its day's count."""
    agg = (
        votes.dropDuplicates(["Id"])
        .where(F.col("CreationDate").isNotNull())
        .groupBy(F.col("CreationDate").alias("day"), F.col("VoteTypeId").alias("vote_type_id"))
        .agg(F.count("*").alias("votes"))
    )
    target = MergedTable(
        votes.sparkSession, root, "daily_votes_by_type", DAILY_VOTES_SCHEMA, F.date_format(F.col("day"), "yyyy-MM")
    )
    return _merge_updates(agg, target, ["day", "vote_type_id"], checkpoint, "daily_votes")


def current_post_tags_stream(
    posthistory: DataFrame, tags: DataFrame, root: str, checkpoint: str
) -> StreamingQuery:
    """Each post's current tags, replaced per post whenever a newer tag revision arrives.

    State holds each post's latest tag revision (latest time, ties to the higher id),
    however late a revision arrives; each micro-batch rewrites the rows of the posts
    whose latest revision changed.
    """
    latest = current_tag_revisions(posthistory)
    names = tags.select(F.col("TagName").alias("tag_name"), F.col("Id").alias("tag_id"))
    target = MergedTable(
        posthistory.sparkSession, root, "posts_tags", CLEAN_SPECS["posts_tags"].schema, key_bucket("post_id")
    )

    def tagged(batch: DataFrame) -> DataFrame:
        items = batch.select(
            "post_id", naive_to_utc("CreationDate").alias("tagged_time"),
            F.explode(F.array_distinct(parse_tag_list("Text"))).alias("tag_name"),
        )
        return items.join(names, "tag_name").select("post_id", "tag_id", "tagged_time")

    latest = latest.withColumnRenamed("PostId", "post_id")
    return _merge_updates(latest, target, ["post_id"], checkpoint, "current_post_tags", tagged)


MERGED_SCHEMAS = {
    "monthly_activity_counts": MONTHLY_COUNTS_SCHEMA,
    "question_first_answer": FIRST_ANSWER_SCHEMA,
    "daily_votes_by_type": DAILY_VOTES_SCHEMA,
    "posts_tags": CLEAN_SPECS["posts_tags"].schema,
}


def read_merged(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current rows of a table that a streaming job merges into under ``root``."""
    return MergedTable(spark, root, table, MERGED_SCHEMAS[table], None).read()

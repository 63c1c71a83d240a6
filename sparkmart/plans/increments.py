"""Loads that bring stored tables up to date from newer exports or batches.

Every job here may be repeated, stopped and started again, or run beside another writer: what it
adds becomes visible with one commit, and a commit that another writer got ahead of is built anew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.relational import surrogate_key
from sparkmart.plans.specs import WAREHOUSE_SPECS
from sparkmart.plans.warehouse import ACTIVITY_TYPES, REPUTATION_EDGES, UNKNOWN_KEY, post_dim, user_activities_fact, user_dim
from sparkmart.sources.store import CommitConflict, VersionedStore, new_run_id

# ---------------------------------------------------------------------------- dimension keys

KEY_SCHEMA = "natural_id long, key long"


def persistent_keys(spark: SparkSession, root: str, dimension: str, members: DataFrame) -> DataFrame:
    """(natural_id, key) for every distinct non-NULL id in the one column of ``members``.

    An id keeps the key of its first load for good, also while it is absent.  Only new ids get
    keys, above all earlier ones, and only they are written, so a load costs as much as it adds.
    """
    store, table = VersionedStore(spark, root), f"{dimension}_keys"
    ids = members.select(F.col(members.columns[0]).cast("long").alias("natural_id")).where("natural_id is not null").distinct()

    def number(version: int) -> None:
        known = store.read_all(table, KEY_SCHEMA)
        new = ids.join(known, "natural_id", "left_anti")
        last = known.agg(F.coalesce(F.max("key"), F.lit(0))).first()[0]
        keyed = surrogate_key(new, ["natural_id"], "key", start=last + 1)
        if keyed.limit(1).count():
            run_id = new_run_id()
            store.write(table, keyed, run_id)
            store.commit(run_id, [table], seen=version)

    store.update(number)
    return store.read_all(table, KEY_SCHEMA).join(ids, "natural_id", "left_semi")


# ---------------------------------------------------------------------------- warehouse

FACT = "user_activities_fact"


def refresh_activities(spark: SparkSession, root: str, layer: Mapping[str, DataFrame], before: int | None = None) -> int:
    """Add a clean layer's new activities to the stored fact, and replace the user and post dimensions.

    Stored activities stay as they are, with the demographics that their users had when they were
    loaded.  New ones, those without a time included, get the present demographics.  ``before``
    (yyyyMMdd) leaves out activities of that day and later, and those without a time.  Returns the
    number of activities added.
    """
    store = VersionedStore(spark, root)
    users = user_dim(layer["users"], persistent_keys(spark, root, "user", layer["users"].select("user_id")))
    posts = post_dim(layer["posts"], layer["post_types"], persistent_keys(spark, root, "post", layer["posts"].select("post_id")))

    def add(version: int) -> int:
        run_id = new_run_id()
        people = spark.read.parquet(store.write("user_dim", users, run_id))
        pages = spark.read.parquet(store.write("post_dim", posts, run_id))
        fact = user_activities_fact(layer["posts"], layer["votes"], people, pages)
        if before is not None:
            fact = fact.where((F.col("activity_date_key") != UNKNOWN_KEY) & (F.col("activity_date_key") < before))
        identity = ["user_activity_type_key", "user_activity_id"]
        stored = store.read_all(FACT, WAREHOUSE_SPECS[FACT].schema).select(*identity)
        path = store.write(FACT, fact.join(stored, identity, "left_anti"), run_id)
        store.commit(run_id, ["user_dim", "post_dim", FACT], seen=version)
        return spark.read.parquet(path).count()

    return store.update(add)


def activity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Stored activities with their user's reputation band when they were loaded, and now.

    A band is the number of band edges at or below the reputation; NULL without a known user.
    """
    store = VersionedStore(spark, root)
    band = lambda key: F.when(F.col("user_key") != UNKNOWN_KEY, (F.col(key) - 1) % (len(REPUTATION_EDGES) + 2) - 1).cast("int")
    users = store.read("user_dim").select("user_key", "user_id", "current_user_demographic_key")
    names = F.create_map(*[F.lit(x) for key, name, _ in ACTIVITY_TYPES for x in (key, name)])
    # Most votes have no user; those rows don't go through the join.
    fact = store.read_all(FACT, WAREHOUSE_SPECS[FACT].schema)
    known = fact.where(F.col("user_key") != UNKNOWN_KEY).join(users, "user_key")
    unknown = fact.where(F.col("user_key") == UNKNOWN_KEY)
    return known.unionByName(unknown, allowMissingColumns=True).select(
        names[F.col("user_activity_type_key")].alias("activity_type"), F.col("user_activity_id").alias("activity_id"), "user_id",
        band("user_demographic_key").alias("reputation_band"), band("current_user_demographic_key").alias("current_reputation_band"),
    )


# ---------------------------------------------------------------------------- totals per user

TOTALS_SCHEMA = "user_id long, activities long, first_activity_time timestamp, last_activity_time timestamp"


class ActivityTotals:
    """Stored activities per user, added to in batches by any number of writers at once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = VersionedStore(spark, root)

    def current(self) -> DataFrame:
        """(user_id, activities, first_activity_time, last_activity_time), of whole batches only."""
        return self.store.read("totals", TOTALS_SCHEMA) if self.store.exists("totals") else self.spark.createDataFrame([], TOTALS_SCHEMA)

    def applied(self) -> set[str]:
        return {c["info"]["batch"] for c in self.store.commits() if "batch" in c["info"]}

    def start(self, batch: str, activities: DataFrame) -> PendingBatch:
        """Prepare a batch of (user_id, activity_time) rows; its ``finish`` makes it count."""
        return PendingBatch(self, batch, activities)


class PendingBatch:
    """A batch added to the totals as they were read, not yet visible to anyone."""

    def __init__(self, totals: ActivityTotals, batch: str, activities: DataFrame):
        self.totals, self.batch = totals, batch
        counted = activities.groupBy("user_id").agg(
            F.count("*").alias("activities"), F.min("activity_time").alias("first_activity_time"), F.max("activity_time").alias("last_activity_time")
        )
        # Written once, so that a second attempt doesn't count the batch's rows again.
        path = totals.store.write("batches", counted, new_run_id())
        self.counted = totals.spark.read.schema(TOTALS_SCHEMA).parquet(path)
        self._merge()

    def _merge(self) -> None:
        store = self.totals.store
        self.seen, self.run_id = store.version(), new_run_id()
        merged = self.totals.current().unionByName(self.counted).groupBy("user_id").agg(
            F.sum("activities").alias("activities"), F.min("first_activity_time").alias("first_activity_time"),
            F.max("last_activity_time").alias("last_activity_time"),
        )
        store.write("totals", merged, self.run_id)

    def finish(self) -> bool:
        """Publish the totals with this batch; false if a batch of this name counts already."""
        while self.batch not in self.totals.applied():
            try:
                self.totals.store.commit(self.run_id, ["totals"], {"batch": self.batch}, seen=self.seen)
                return True
            except CommitConflict:
                self._merge()
        return False

"""States over time: tag periods of posts, question states by month, activity cubes, and code usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import naive_to_utc, parse_tag_list, utc_date
from sparkmart.operators.relational import dedup_by_id, filter_codes
from sparkmart.plans.clean import POST_HISTORY_TYPES, POST_LINK_TYPES, POST_TYPES, TAG_REVISION_TYPES, VOTE_TYPES
from sparkmart.plans.loads import published_clean_layer, published_ctes_sql
from sparkmart.plans.warehouse import ACTIVITY_TYPES, AGE_EDGES, REPUTATION_EDGES, UNKNOWN_KEY, activities, run_question_post_life_cycle_fact
from sparkmart.sources.raw import RawTables

# ---------------------------------------------------------------------------- tags as of any time


def post_tag_periods(posthistory: DataFrame, tags: DataFrame) -> DataFrame:
    """When each post carried each tag: one row per unbroken run of tag revisions that name it.

    A revision replaces all tags of the one before it (by time, NULL first, then id).  A period
    starts at its first revision's time and ends at that of the first revision without the tag;
    the last revision's tags are current.  To look tags up as of a time t, keep the periods with
    ``valid_from <= t`` whose ``valid_to`` is NULL or later than t.
    """
    revisions = dedup_by_id(filter_codes(posthistory, "PostHistoryTypeId", TAG_REVISION_TYPES).select("Id", "PostId", "CreationDate", "Text"))
    # Texts stay out of the sort: they are short lists, but a post may have many revisions.
    in_order = Window.partitionBy("PostId").orderBy(F.col("CreationDate").asc_nulls_first(), "Id")
    numbered = revisions.select(
        "Id", "PostId", "CreationDate", F.array_distinct(parse_tag_list("Text")).alias("names"),
        F.row_number().over(in_order).alias("place"),
        F.lead(F.struct("CreationDate")).over(in_order).alias("next"),
    )
    carried = numbered.select("Id", "PostId", "CreationDate", "place", "next", F.explode("names").alias("TagName"))
    carried = carried.join(tags.select("TagName", F.col("Id").alias("tag_id")), "TagName")
    # Places go up by one within a run, and so do the numbers among the revisions with the tag.
    same_run = F.col("place") - F.row_number().over(Window.partitionBy("PostId", "tag_id").orderBy("place"))
    runs = carried.withColumn("run", same_run).groupBy("PostId", "tag_id", "run").agg(
        F.min_by(F.struct("Id", "CreationDate"), "place").alias("first"), F.max_by(F.struct("next"), "place").alias("last")
    )
    return runs.select(
        F.col("PostId").alias("post_id"), "tag_id", F.col("first.Id").alias("first_revision_id"),
        naive_to_utc("first.CreationDate").alias("valid_from"),
        naive_to_utc("last.next.CreationDate").alias("valid_to"), F.col("last.next").isNull().alias("is_current"),
    )


def run_post_tag_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return post_tag_periods(raw["posthistory"], raw["tags"])


# ---------------------------------------------------------------------------- question states


def question_states_by_month(life_cycle: DataFrame) -> DataFrame:
    """How many questions stood unanswered, answered, accepted or closed at the end of each month.

    Takes the question life-cycle fact.  Every question enters and leaves a state at most once, so
    the changes are counted per month and added up over the months; no question is repeated for
    the months it lives through.  Questions without a creation time don't count.
    """
    never = F.lit(1 << 30)

    def month(milestone: str) -> Column:
        key = F.col(f"{milestone}_date_key")
        return F.when(key != UNKNOWN_KEY, F.floor(key / 10000).cast("int") * 12 + F.floor(key / 100).cast("int") % 100 - 1)

    # A milestone before the creation counts from the creation on.
    reached = lambda milestone: F.when(month(milestone).isNull(), never).otherwise(F.greatest(month(milestone), F.col("created")))
    times = life_cycle.withColumn("created", month("created")).where("created is not null").select(
        "created", reached("closed").alias("closed"), reached("accepted_answer").alias("accepted"), reached("first_answer").alias("answered")
    )
    stays = [
        ("unanswered", F.col("created"), F.least("answered", "accepted", "closed")), ("answered", F.col("answered"), F.least("accepted", "closed")),
        ("accepted", F.col("accepted"), F.col("closed")), ("closed", F.col("closed"), never),
    ]
    change = lambda state, at, by, valid: F.when(valid, F.struct(F.lit(state).alias("state"), at.alias("month"), F.lit(by).alias("by")))
    changes = F.array(*[change(s, at, by, start < end) for s, start, end in stays for at, by in ((start, 1), (end, -1))])
    # The creation month itself, so that the range of months is known.
    created = F.array(F.struct(F.lit("created").alias("state"), F.col("created").alias("month"), F.lit(1).alias("by")))
    counted = times.select(F.explode(F.concat(created, F.filter(changes, lambda c: c.isNotNull()))).alias("c")).where(F.col("c.month") < never)
    counted = counted.groupBy("c.month").agg(*[F.sum(F.when(F.col("c.state") == s, F.col("c.by")).otherwise(0)).alias(s) for s in ("created", *(s for s, *_ in stays))])
    # One row per month from here on.
    span = counted.where("created > 0").agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low is not null")
    months = span.select(F.explode(F.sequence("low", "high")).alias("month"), "high")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(counted, "month", "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("long").alias(s) for s, *_ in stays],
    )
    return totals


def run_question_states_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return question_states_by_month(run_question_post_life_cycle_fact(spark, raw_dir))


# ---------------------------------------------------------------------------- activity cube


def band_name(value: Column, edges: Sequence[int]) -> Column:
    """The highest edge at or below a value as text, 'low' below all of them, 'unknown' for NULL."""
    name = F.when(value.isNull(), "unknown")
    for edge in sorted(edges, reverse=True):
        name = name.when(value >= edge, str(edge))
    return name.otherwise("low")


def activity_demographics_cube(
    posts: DataFrame, votes: DataFrame, users: DataFrame, age_edges: Sequence[int] = AGE_EDGES, reputation_edges: Sequence[int] = REPUTATION_EDGES
) -> DataFrame:
    """Activities and distinct known users by year, activity type, age band and reputation band.

    Each label may also be 'all'.  Activities are first counted per user, year and type, so the
    sixteen groupings repeat these counts and not the activities.
    """
    names = F.create_map(*[F.lit(x) for key, name, _ in ACTIVITY_TYPES for x in (key, name)])
    year = F.coalesce(F.date_format(utc_date("t"), "yyyy"), F.lit("unknown"))
    per_user = activities(posts, votes).groupBy(
        year.alias("year"), names[F.col("user_activity_type_key")].alias("activity_type"), F.col("actor").alias("user_id")
    ).agg(F.count("*").alias("n"))
    bands = users.select("user_id", band_name(F.col("age"), age_edges).alias("age_band"), band_name(F.col("reputation"), reputation_edges).alias("reputation_band"))
    labels = ["year", "activity_type", "age_band", "reputation_band"]
    known = per_user.join(bands, "user_id", "left").withColumn("user_id", F.when(F.col("age_band").isNotNull(), F.col("user_id")))
    return known.fillna("unknown", labels).cube(*labels).agg(
        F.sum("n").alias("activities"), F.count_distinct("user_id").alias("active_users")
    ).fillna("all", labels).where("activities > 0")


def run_activity_demographics_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    layer = published_clean_layer(RawTables(spark, raw_dir))
    return activity_demographics_cube(layer["posts"], layer["votes"], layer["users"])


def _band_sql(column: str, edges: Sequence[int]) -> str:
    whens = " ".join(f"WHEN {column} >= {e} THEN '{e}'" for e in sorted(edges, reverse=True))
    return f"CASE WHEN {column} IS NULL THEN 'unknown' {whens} ELSE 'low' END"


ACTIVITY_DEMOGRAPHICS_CUBE_SQL = f"""WITH {published_ctes_sql()},
acts AS (
  SELECT owner_user_id AS actor, created_time AS t, CASE post_type_id WHEN 1 THEN 'Question' ELSE 'Answer' END AS kind FROM p_posts
  UNION ALL
  SELECT user_id, created_time, CASE vote_type_id WHEN 2 THEN 'Upvote' WHEN 3 THEN 'Downvote' WHEN 5 THEN 'Favorite' WHEN 8 THEN 'Bounty' END FROM p_votes
),
labelled AS (
  SELECT coalesce(strftime(t, '%Y'), 'unknown') AS y, kind, u.user_id AS u,
         {_band_sql('u.age', AGE_EDGES)} AS a, {_band_sql('u.reputation', REPUTATION_EDGES)} AS r
  FROM acts LEFT JOIN p_users u ON u.user_id = actor
)
SELECT coalesce(y, 'all') AS year, coalesce(kind, 'all') AS activity_type, coalesce(a, 'all') AS age_band,
       coalesce(r, 'all') AS reputation_band, count(*) AS activities, count(DISTINCT u) AS active_users
FROM labelled GROUP BY CUBE (y, kind, a, r) HAVING count(*) > 0
"""

# ---------------------------------------------------------------------------- codes in raw tables

#: Raw table -> (column of its type code, declared codes).
TYPE_CODES = {
    "posts": ("PostTypeId", POST_TYPES), "votes": ("VoteTypeId", VOTE_TYPES), "postlinks": ("LinkTypeId", POST_LINK_TYPES),
    "posthistory": ("PostHistoryTypeId", POST_HISTORY_TYPES),
}


def code_usage(df: DataFrame, column: str, declared: Sequence[int], table: str) -> DataFrame:
    """(table_name, code, declared, row_count): distinct ids per code, for codes declared or found; NULL is a code."""
    found = dedup_by_id(df.select("Id", column)).groupBy(F.col(column).cast("int").alias("code")).agg(F.count("*").alias("rows"))
    known = df.sparkSession.createDataFrame([(c,) for c in declared], "declared_code int")
    both = found.join(known, F.col("code") == F.col("declared_code"), "full")
    return both.select(
        F.lit(table).alias("table_name"), F.coalesce("code", "declared_code").alias("code"),
        F.col("declared_code").isNotNull().alias("declared"), F.coalesce("rows", F.lit(0)).alias("row_count"),
    )


def run_raw_code_usage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often each type code occurs in the raw tables, and which ones the clean layer doesn't know."""
    raw = RawTables(spark, raw_dir)
    posts, *others = (code_usage(raw[t], column, [row[0] for row in rows], t) for t, (column, rows) in TYPE_CODES.items())
    for usage in others:
        posts = posts.unionByName(usage)
    return posts


RAW_CODE_USAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, coalesce(code, d)::INTEGER AS code, d IS NOT NULL AS declared, coalesce(n, 0) AS row_count
FROM (SELECT "{column}" AS code, count(DISTINCT "Id") AS n FROM {table} GROUP BY 1)
FULL JOIN (SELECT unnest([{', '.join(str(row[0]) for row in rows)}]) AS d) ON code = d"""
    for table, (column, rows) in TYPE_CODES.items()
)

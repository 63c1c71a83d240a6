"""The clean layer: 15 normalized tables built from the eight raw exports.

Each ``clean_*`` function is a pure DataFrame transformation; parents are passed in
as arguments rather than read back from a store.  ``build_clean_layer`` wires them
together, parents before children.  Every function ends by projecting onto its
``TableSpec`` so column order and types are always the declared ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import blank_to_null, date_to_utc, naive_to_utc, parse_tag_list, yes_no_flag
from sparkmart.operators.relational import (
    conform_schema,
    dedup_by_id,
    dedup_by_id_in_place,
    distinct_values,
    fill_measures,
    filter_codes,
    flag_referenced,
    keep_known_codes,
    keep_valid_edges,
    keep_with_parent,
    keep_with_parent_in_place,
    latest_per_key,
    lookup_key,
    rename_columns,
    role_lookup,
    surrogate_key,
)
from sparkmart.plans.specs import CLEAN_ORDER, CLEAN_SPECS
from sparkmart.sources.literal import literal_table
from sparkmart.sources.raw import RawTables

# Post types kept in the clean layer: (id, name, description).
POST_TYPES: tuple[tuple[int, str, str], ...] = (
    (1, "Question", "A question asked by a user"),
    (2, "Answer", "An answer to a question"),
)

# Vote types kept in the clean layer.
VOTE_TYPES: tuple[tuple[int, str, str], ...] = (
    (2, "Upvote", "The post is useful"),
    (3, "Downvote", "The post is not useful"),
    (5, "Favorite", "The user marked the post as a favorite"),
    (8, "Bounty", "The user offered a bounty on the post"),
)

# Post link types.
POST_LINK_TYPES: tuple[tuple[int, str, str], ...] = (
    (1, "Related", "The posts are related"),
    (3, "Duplicate", "The post duplicates the related post"),
)

# The 22 post history event types kept in the clean layer.
POST_HISTORY_TYPES: tuple[tuple[int, str, str], ...] = (
    (1, "Initiate Title", "The first title of a question"),
    (2, "Initiate Body", "The first body of a post"),
    (3, "Initiate Tags", "The first tags of a question"),
    (4, "Edit Title", "The title was changed"),
    (5, "Edit Body", "The body was changed"),
    (6, "Edit Tags", "The tags were changed"),
    (7, "Rollback Title", "The title went back to an earlier revision"),
    (8, "Rollback Body", "The body went back to an earlier revision"),
    (9, "Rollback Tags", "The tags went back to an earlier revision"),
    (10, "Close Question", "The question was closed"),
    (11, "Reopen Question", "The question was reopened"),
    (12, "Close Answer", "The answer was closed"),
    (13, "Reopen Answer", "The answer was reopened"),
    (16, "Community Owned", "The post became community owned"),
    (24, "Approve Proposed Edit", "A suggested edit was approved"),
    (25, "Post Twitter", "The post was announced on Twitter"),
    (33, "Accept Answer", "An answer was accepted"),
    (34, "Change Accepted Answer", "The accepted answer was changed"),
    (35, "Transfer To Other Site", "The post moved to another site"),
    (36, "Transfer From Other Site", "The post arrived from another site"),
    (37, "Transfer From This Site", "The post moved away from this site"),
    (38, "Transfer To This Site", "The post arrived on this site"),
)

RETAINED_POST_TYPES = (1, 2)
TAG_REVISION_TYPES = (3, 6)


def _conform(df: DataFrame, table: str) -> DataFrame:
    return conform_schema(df, CLEAN_SPECS[table].schema)


def code_table(spark: SparkSession, table: str, rows: Sequence[tuple[int, str, str]]) -> DataFrame:
    return literal_table(spark, CLEAN_SPECS[table].schema, rows)


def retained_post_ids(posts: DataFrame) -> DataFrame:
    """Ids of raw questions and answers, the posts the clean layer keeps."""
    return filter_codes(posts, "PostTypeId", RETAINED_POST_TYPES).select(F.col("Id").alias("post_id"))


# ---------------------------------------------------------------------------- users


def clean_users(users: DataFrame) -> DataFrame:
    """Every raw user, with snake-case columns, UTC instants and zero-filled counters."""
    out = rename_columns(
        users,
        {
            "Id": "user_id", "AccountId": "display_id", "DisplayName": "display_name", "Age": "age",
            "AboutMe": "about_me", "Location": "location", "WebsiteUrl": "website_url",
            "ProfileImageUrl": "profile_image_url", "Reputation": "reputation", "Views": "views",
            "UpVotes": "upvotes", "DownVotes": "downvotes",
        },
    )
    out = fill_measures(out, ["reputation", "views", "upvotes", "downvotes"])
    out = out.withColumns(
        {
            "created_time": naive_to_utc("CreationDate"),
            "last_accessed_time": naive_to_utc("LastAccessDate"),
        }
    )
    return _conform(out, "users")


# ---------------------------------------------------------------------------- badges


def clean_badges(badges: DataFrame) -> DataFrame:
    """One row per distinct badge name (compared exactly), keyed 1..n in name order."""
    names = distinct_values(badges, ["Name"]).withColumnRenamed("Name", "name")
    keyed = surrogate_key(names, [F.col("name").asc_nulls_first()], "badge_id")
    return _conform(keyed, "badges")


def clean_users_badges(badges: DataFrame, clean_badges_df: DataFrame) -> DataFrame:
    """One row per grant with a known name; the name becomes its badge id."""
    grants = badges.where(F.col("Name").isNotNull()).select(
        F.col("Id"), F.col("UserId").alias("user_id"), F.col("Name").alias("name"),
        naive_to_utc("Date").alias("granted_time"),
    )
    # Badge names form a small vocabulary; Spark broadcasts it when its measured size allows.
    grants = lookup_key(grants, clean_badges_df, "name", "badge_id")
    keyed = surrogate_key(grants, ["Id"], "badge_granted_id")
    return _conform(keyed, "users_badges")


# ---------------------------------------------------------------------------- posts


def clean_post_types(spark: SparkSession, rows: Sequence[tuple[int, str, str]] = POST_TYPES) -> DataFrame:
    return code_table(spark, "post_types", rows)


def clean_posts(posts: DataFrame, types: Sequence[int] = RETAINED_POST_TYPES) -> DataFrame:
    """Questions and answers with UTC instants and zero-filled measures."""
    out = filter_codes(posts, "PostTypeId", types)
    out = rename_columns(
        out,
        {
            "Id": "post_id", "PostTypeId": "post_type_id", "OwnerUserId": "owner_user_id",
            "OwnerDisplayName": "owner_display_name", "Title": "title", "Body": "body",
            "Score": "score", "ViewCount": "view_count", "AnswerCount": "answer_count",
            "CommentCount": "comment_count", "FavoriteCount": "favorite_count",
            "LastEditorUserId": "last_editor_user_id",
            "LastEditorDisplayName": "last_editor_display_name",
        },
    )
    out = fill_measures(out, ["score", "view_count", "answer_count", "comment_count", "favorite_count"])
    out = out.withColumns(
        {
            "created_time": naive_to_utc("CreaionDate"),
            "last_activity_time": naive_to_utc("LasActivityDate"),
            "last_edited_time": naive_to_utc("LastEditDate"),
            "community_owned_time": naive_to_utc("CommunityOwnedDate"),
            "closed_time": naive_to_utc("ClosedDate"),
        }
    )
    return _conform(out, "posts")


def clean_posts_answers(posts: DataFrame) -> DataFrame:
    """One row per answer under its parent; 'YES' if any post names it as accepted."""
    answers = filter_codes(posts, "PostTypeId", [2]).select(
        F.col("ParentId").alias("post_id"), F.col("Id").alias("answer_post_id"),
        naive_to_utc("CreaionDate").alias("answered_time"),
    )
    flagged = flag_referenced(answers, "answer_post_id", posts, "AcceptedAnswerId", "__accepted")
    out = flagged.withColumn("is_accepted_answer", yes_no_flag(F.col("__accepted")))
    return _conform(out, "posts_answers")


def clean_comments(comments: DataFrame, posts: DataFrame, keep=keep_with_parent) -> DataFrame:
    """Comments on retained posts, with zero-filled score; display names unchanged."""
    kept = keep(comments, "PostId", retained_post_ids(posts), "post_id")
    out = rename_columns(
        kept,
        {"Id": "comment_id", "PostId": "post_id", "UserId": "user_id",
         "UserDisplayName": "user_display_name", "Text": "body", "Score": "score"},
    )
    out = fill_measures(out, ["score"]).withColumn("created_time", naive_to_utc("CreationDate"))
    return _conform(out, "comments")


# ---------------------------------------------------------------------------- tags


def clean_tags(tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Tags with the bodies of their excerpt and wiki posts (any post type)."""
    refs = tags.select(F.explode(F.array("ExcerptPostId", "WikiPostId")).alias("Id")).where(
        F.col("Id").isNotNull()
    )
    # Only the few referenced bodies travel to the join, never the whole posts table.
    bodies = posts.select("Id", "Body").join(refs.distinct(), on="Id", how="left_semi")
    out = role_lookup(tags, bodies, "Id", {"ExcerptPostId": "excerpt", "WikiPostId": "description"}, "Body")
    out = rename_columns(out, {"Id": "tag_id", "TagName": "name", "Count": "usage_count"})
    out = fill_measures(out, ["usage_count"])
    return _conform(out, "tags")


def current_tag_revisions(posthistory: DataFrame) -> DataFrame:
    """Per PostId (NULL one group) the latest tag revision: latest time, ties to the higher Id."""
    revisions = filter_codes(posthistory, "PostHistoryTypeId", TAG_REVISION_TYPES)
    return latest_per_key(revisions, ["PostId"], ["CreationDate", "Id"], ["Text"])


def clean_posts_tags(posthistory: DataFrame, tags: DataFrame) -> DataFrame:
    """Current tags of each post, from its latest tag revision, matched to tag ids exactly.

    ``tags`` may be raw (``Id``, ``TagName``) or clean (``tag_id``, ``name``).
    """
    if "TagName" in tags.columns:
        names = tags.select(F.col("TagName").alias("tag_name"), F.col("Id").alias("tag_id"))
    else:
        names = tags.select(F.col("name").alias("tag_name"), "tag_id")
    latest = current_tag_revisions(posthistory)
    items = latest.select(
        F.col("PostId").alias("post_id"),
        naive_to_utc("CreationDate").alias("tagged_time"),
        F.explode(F.array_distinct(parse_tag_list("Text"))).alias("tag_name"),
    )
    # The tag vocabulary is small; the optimizer broadcasts it from its measured size,
    # so the power-law skew of tag names never meets a shuffle.
    out = items.join(names, on="tag_name", how="inner")
    return _conform(out, "posts_tags")


# ---------------------------------------------------------------------------- votes


def clean_vote_types(spark: SparkSession, rows: Sequence[tuple[int, str, str]] = VOTE_TYPES) -> DataFrame:
    return code_table(spark, "vote_types", rows)


def clean_votes(votes: DataFrame, vote_types: DataFrame, posts: DataFrame) -> DataFrame:
    """Votes of known types on retained posts; copies of a vote count once."""
    known = keep_known_codes(votes, "VoteTypeId", vote_types, "vote_type_id")
    kept = keep_with_parent(known, "PostId", retained_post_ids(posts), "post_id")
    out = rename_columns(
        dedup_by_id(kept),
        {"Id": "vote_id", "UserId": "user_id", "PostId": "post_id", "VoteTypeId": "vote_type_id",
         "BountyAmount": "bounty_amount"},
    ).withColumn("created_time", date_to_utc("CreationDate"))
    return _conform(out, "votes")


# ---------------------------------------------------------------------------- links


def clean_post_link_types(
    spark: SparkSession, rows: Sequence[tuple[int, str, str]] = POST_LINK_TYPES
) -> DataFrame:
    return code_table(spark, "post_link_types", rows)


def clean_post_links(postlinks: DataFrame, posts: DataFrame) -> DataFrame:
    """Links with both ends retained; the link type is kept, known or not."""
    kept = keep_valid_edges(postlinks, "PostId", "RelatedPostId", retained_post_ids(posts), "post_id")
    out = rename_columns(
        kept,
        {"Id": "post_link_id", "LinkTypeId": "link_type_id", "PostId": "post_id",
         "RelatedPostId": "related_post_id"},
    ).withColumn("created_time", naive_to_utc("CreationDate"))
    return _conform(out, "post_links")


# ---------------------------------------------------------------------------- history


def clean_post_history_types(
    spark: SparkSession, rows: Sequence[tuple[int, str, str]] = POST_HISTORY_TYPES
) -> DataFrame:
    return code_table(spark, "post_history_types", rows)


def clean_post_histories(
    posthistory: DataFrame, history_types: DataFrame, posts: DataFrame, keep=keep_with_parent, dedup=dedup_by_id
) -> DataFrame:
    """History events of known types on retained posts; copies count once."""
    known = keep_known_codes(posthistory, "PostHistoryTypeId", history_types, "post_history_type_id")
    kept = keep(known, "PostId", retained_post_ids(posts), "post_id")
    out = rename_columns(
        dedup(kept),
        {"Id": "post_history_id", "PostHistoryTypeId": "post_history_type_id",
         "RevisionGUID": "revision_guid", "UserId": "user_id", "PostId": "post_id",
         "Text": "text", "Comment": "comment"},
    ).withColumns(
        {
            "user_display_name": blank_to_null("UserDisplayName"),
            "created_time": naive_to_utc("CreationDate"),
        }
    )
    return _conform(out, "post_histories")


# ---------------------------------------------------------------------------- layer


class CleanLayer(Mapping):
    """The 15 clean tables as lazy DataFrames, each built on first use.

    A query that needs two tables builds two (plus the parents they depend on), not
    fifteen.  Iteration follows the parents-first order.  With ``whole_rows``, tables with
    long texts are built for readers of all their columns: their keys are compared first,
    and the texts aren't shuffled.
    """

    def __init__(self, raw: RawTables, whole_rows: bool = False):
        self.raw = raw
        self.keep = keep_with_parent_in_place if whole_rows else keep_with_parent
        self.dedup = dedup_by_id_in_place if whole_rows else dedup_by_id
        self._tables: dict[str, DataFrame] = {}

    def _build(self, name: str) -> DataFrame:
        raw, spark = self.raw, self.raw.spark
        if name == "users":
            return clean_users(raw["users"])
        if name == "badges":
            return clean_badges(raw["badges"])
        if name == "users_badges":
            return clean_users_badges(raw["badges"], self["badges"])
        if name == "post_types":
            return clean_post_types(spark)
        if name == "posts":
            return clean_posts(raw["posts"])
        if name == "posts_answers":
            return clean_posts_answers(raw["posts"])
        if name == "comments":
            return clean_comments(raw["comments"], raw["posts"], self.keep)
        if name == "tags":
            return clean_tags(raw["tags"], raw["posts"])
        if name == "posts_tags":
            return clean_posts_tags(raw["posthistory"], raw["tags"])
        if name == "vote_types":
            return clean_vote_types(spark)
        if name == "votes":
            return clean_votes(raw["votes"], self["vote_types"], raw["posts"])
        if name == "post_link_types":
            return clean_post_link_types(spark)
        if name == "post_links":
            return clean_post_links(raw["postlinks"], raw["posts"])
        if name == "post_history_types":
            return clean_post_history_types(spark)
        if name == "post_histories":
            return clean_post_histories(raw["posthistory"], self["post_history_types"], raw["posts"], self.keep, self.dedup)
        raise KeyError(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in CLEAN_SPECS:
            raise KeyError(name)
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(CLEAN_ORDER)

    def __len__(self) -> int:
        return len(CLEAN_ORDER)


def build_clean_layer(raw: RawTables, whole_rows: bool = False) -> CleanLayer:
    """All 15 clean tables, parents before children, built lazily on access."""
    return CleanLayer(raw, whole_rows)


# ---------------------------------------------------------------------------- jobs
# Each job reads the raw exports under ``raw_dir`` and returns one clean table.


def run_clean_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_users(RawTables(spark, raw_dir)["users"])


def run_clean_badges(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_badges(RawTables(spark, raw_dir)["badges"])


def run_clean_users_badges(spark: SparkSession, raw_dir: str) -> DataFrame:
    badges = RawTables(spark, raw_dir)["badges"]
    return clean_users_badges(badges, clean_badges(badges))


def run_clean_posts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_posts(RawTables(spark, raw_dir)["posts"])


def run_clean_posts_answers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_posts_answers(RawTables(spark, raw_dir)["posts"])


def run_clean_comments(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return clean_comments(raw["comments"], raw["posts"])


def run_clean_tags(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return clean_tags(raw["tags"], raw["posts"])


def run_clean_posts_tags(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return clean_posts_tags(raw["posthistory"], raw["tags"])


def run_clean_votes(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return clean_votes(raw["votes"], clean_vote_types(spark), raw["posts"])


def run_clean_post_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return clean_post_links(raw["postlinks"], raw["posts"])


def run_clean_post_histories(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return clean_post_histories(raw["posthistory"], clean_post_history_types(spark), raw["posts"])


# ---------------------------------------------------------------------------- reference SQL
# Each statement gives the same table over the raw exports (DuckDB dialect); the tests
# compare the Spark job with it.  Surrogate keys follow the natural sort order.

RETAINED_POSTS_SQL = "(SELECT Id FROM posts WHERE PostTypeId IN (1, 2))"

CLEAN_USERS_SQL = """
SELECT Id AS user_id, AccountId AS display_id, DisplayName AS display_name, Age AS age,
       AboutMe AS about_me, Location AS location, WebsiteUrl AS website_url,
       ProfileImageUrl AS profile_image_url, coalesce(Reputation, 0) AS reputation,
       coalesce(Views, 0) AS views, coalesce(UpVotes, 0) AS upvotes, coalesce(DownVotes, 0) AS downvotes,
       date_trunc('second', CreationDate) AS created_time,
       date_trunc('second', LastAccessDate) AS last_accessed_time
FROM users
"""

CLEAN_BADGES_SQL = """
SELECT row_number() OVER (ORDER BY Name NULLS FIRST)::BIGINT AS badge_id, Name AS name
FROM (SELECT DISTINCT Name FROM badges)
"""

CLEAN_USERS_BADGES_SQL = f"""
WITH b AS ({CLEAN_BADGES_SQL})
SELECT row_number() OVER (ORDER BY g.Id)::BIGINT AS badge_granted_id, g.UserId AS user_id,
       b.badge_id, date_trunc('second', g.Date) AS granted_time
FROM badges g JOIN b ON b.name = g.Name
"""

CLEAN_POSTS_SQL = """
SELECT Id AS post_id, PostTypeId AS post_type_id, OwnerUserId AS owner_user_id,
       OwnerDisplayName AS owner_display_name, Title AS title, Body AS body,
       coalesce(Score, 0) AS score, coalesce(ViewCount, 0) AS view_count,
       coalesce(AnswerCount, 0) AS answer_count, coalesce(CommentCount, 0) AS comment_count,
       coalesce(FavoriteCount, 0) AS favorite_count, LastEditorUserId AS last_editor_user_id,
       LastEditorDisplayName AS last_editor_display_name,
       date_trunc('second', CreaionDate) AS created_time,
       date_trunc('second', LasActivityDate) AS last_activity_time,
       date_trunc('second', LastEditDate) AS last_edited_time,
       date_trunc('second', CommunityOwnedDate) AS community_owned_time,
       date_trunc('second', ClosedDate) AS closed_time
FROM posts WHERE PostTypeId IN (1, 2)
"""

CLEAN_POSTS_ANSWERS_SQL = """
SELECT ParentId AS post_id, Id AS answer_post_id,
       CASE WHEN Id IN (SELECT AcceptedAnswerId FROM posts WHERE AcceptedAnswerId IS NOT NULL)
            THEN 'YES' ELSE 'NO' END AS is_accepted_answer,
       date_trunc('second', CreaionDate) AS answered_time
FROM posts WHERE PostTypeId = 2
"""

CLEAN_COMMENTS_SQL = f"""
SELECT Id AS comment_id, PostId AS post_id, UserId AS user_id, UserDisplayName AS user_display_name,
       Text AS body, coalesce(Score, 0) AS score, date_trunc('second', CreationDate) AS created_time
FROM comments WHERE PostId IN {RETAINED_POSTS_SQL}
"""

CLEAN_TAGS_SQL = """
SELECT t.Id AS tag_id, t.TagName AS name, coalesce(t.Count, 0) AS usage_count,
       e.Body AS excerpt, w.Body AS description
FROM tags t LEFT JOIN posts e ON e.Id = t.ExcerptPostId LEFT JOIN posts w ON w.Id = t.WikiPostId
"""

CLEAN_POSTS_TAGS_SQL = r"""
WITH r AS (
  SELECT PostId, CreationDate, Text,
         row_number() OVER (PARTITION BY PostId ORDER BY CreationDate DESC NULLS LAST, Id DESC) AS rn
  FROM posthistory WHERE PostHistoryTypeId IN (3, 6)
),
i AS (
  SELECT DISTINCT PostId, CreationDate,
         unnest(string_split_regex(regexp_replace(Text, '\s*<', '', 'g'), '[>,]')) AS item
  FROM r WHERE rn = 1
)
SELECT i.PostId AS post_id, t.Id AS tag_id, date_trunc('second', i.CreationDate) AS tagged_time
FROM i JOIN tags t ON t.TagName = i.item WHERE i.item <> ''
"""

CLEAN_VOTES_SQL = f"""
SELECT DISTINCT Id AS vote_id, UserId AS user_id, PostId AS post_id, VoteTypeId AS vote_type_id,
       BountyAmount AS bounty_amount, CAST(CreationDate AS TIMESTAMP) AS created_time
FROM votes WHERE VoteTypeId IN (2, 3, 5, 8) AND PostId IN {RETAINED_POSTS_SQL}
"""

CLEAN_POST_LINKS_SQL = f"""
SELECT Id AS post_link_id, LinkTypeId AS link_type_id, PostId AS post_id,
       RelatedPostId AS related_post_id, date_trunc('second', CreationDate) AS created_time
FROM postlinks WHERE PostId IN {RETAINED_POSTS_SQL} AND RelatedPostId IN {RETAINED_POSTS_SQL}
"""

CLEAN_POST_HISTORIES_SQL = f"""
SELECT DISTINCT Id AS post_history_id, PostHistoryTypeId AS post_history_type_id,
       RevisionGUID AS revision_guid, UserId AS user_id, nullif(UserDisplayName, '') AS user_display_name,
       PostId AS post_id, Text AS text, Comment AS comment,
       date_trunc('second', CreationDate) AS created_time
FROM posthistory
WHERE PostHistoryTypeId IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 16, 24, 25, 33, 34, 35, 36, 37, 38)
  AND PostId IN {RETAINED_POSTS_SQL}
"""


def code_table_sql(rows: Sequence[tuple[int, str, str]], id_col: str) -> str:
    values = ", ".join(
        "({}, '{}', '{}')".format(i, n.replace("'", "''"), d.replace("'", "''")) for i, n, d in rows
    )
    return f"SELECT col0::INTEGER AS {id_col}, col1 AS name, col2 AS description FROM (VALUES {values})"


CLEAN_POST_TYPES_SQL = code_table_sql(POST_TYPES, "post_type_id")
CLEAN_VOTE_TYPES_SQL = code_table_sql(VOTE_TYPES, "vote_type_id")
CLEAN_POST_LINK_TYPES_SQL = code_table_sql(POST_LINK_TYPES, "link_type_id")
CLEAN_POST_HISTORY_TYPES_SQL = code_table_sql(POST_HISTORY_TYPES, "post_history_type_id")

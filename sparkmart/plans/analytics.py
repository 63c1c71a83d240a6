"""Analytic queries over the raw exports and the clean layer.

Every ``run_*`` job takes the folder of raw exports and returns a DataFrame.  Where
a query's result can be stated exactly in SQL, a ``*_SQL`` constant beside it gives
that statement over the raw tables (DuckDB dialect); the tests compare the two.

Scale notes shared by all queries: counts use partial (map-side) aggregation, so a
hot key (the system user, a popular post or tag) costs one row per map task before
the shuffle; lookups against the small tag vocabulary are broadcast by the optimizer
from its measured size; no query collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import minutes_between, naive_to_utc, utc_month_label, utc_offset
from sparkmart.operators.relational import flag_referenced, surrogate_key
from sparkmart.plans.clean import clean_posts, clean_posts_tags, clean_vote_types, clean_votes
from sparkmart.plans.common import (
    accepted_answers,
    answers,
    distinct_history,
    distinct_votes,
    first_answer_times,
    month_of_naive,
    question_accepted_flag,
    questions,
)
from sparkmart.sources.raw import RawTables

# Current tags per post (the clean posts_tags rule) as a SQL common table expression.
POSTS_TAGS_CTE_SQL = r"""
ranked_tag_revisions AS (
  SELECT PostId, CreationDate, Id, Text,
         row_number() OVER (PARTITION BY PostId ORDER BY CreationDate DESC NULLS LAST, Id DESC) AS rn
  FROM posthistory WHERE PostHistoryTypeId IN (3, 6)
),
tag_items AS (
  SELECT DISTINCT PostId AS post_id, date_trunc('second', CreationDate) AS tagged_time,
         unnest(string_split_regex(regexp_replace(Text, '\s*<', '', 'g'), '[>,]')) AS tag_name
  FROM ranked_tag_revisions WHERE rn = 1
),
posts_tags AS (
  SELECT i.post_id, t.Id AS tag_id, t.TagName AS tag_name, i.tagged_time
  FROM tag_items i JOIN tags t ON t.TagName = i.tag_name
  WHERE i.tag_name <> ''
)
"""


def _tagged_questions(raw: RawTables) -> DataFrame:
    """(post_id, tag_id, tag_name) for current tags of raw questions, each tag name once a question."""
    pt = clean_posts_tags(raw["posthistory"], raw["tags"])
    q = questions(raw["posts"]).select(F.col("Id").alias("post_id"))
    names = raw["tags"].select(F.col("Id").alias("tag_id"), F.col("TagName").alias("tag_name"))
    return pt.join(q, "post_id", "left_semi").join(names, "tag_id").groupBy("post_id", "tag_name").agg(F.min("tag_id").alias("tag_id"))


# ---------------------------------------------------------------------------- acceptance

ACCEPTANCE_RATE_BY_MONTH_SQL = """
SELECT strftime(q.CreaionDate, '%Y-%m') AS month,
       count(*)::BIGINT AS questions,
       count(a.Id)::BIGINT AS accepted,
       count(a.Id)::DOUBLE / count(*) AS accepted_share
FROM posts q
LEFT JOIN posts a ON a.PostTypeId = 2 AND a.Id = q.AcceptedAnswerId AND a.ParentId = q.Id
WHERE q.PostTypeId = 1 AND q.CreaionDate IS NOT NULL
GROUP BY 1
"""


def acceptance_rate_by_month(posts: DataFrame) -> DataFrame:
    """Share of each creation month's questions whose accepted answer really answers them."""
    q = question_accepted_flag(posts).where(F.col("CreaionDate").isNotNull())
    return q.groupBy(month_of_naive("CreaionDate").alias("month")).agg(
        F.count("*").alias("questions"),
        F.count_if("accepted").alias("accepted"),
        (F.count_if("accepted") / F.count("*")).cast("double").alias("accepted_share"),
    )


def run_acceptance_rate_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return acceptance_rate_by_month(RawTables(spark, raw_dir)["posts"])


# ---------------------------------------------------------------------------- weekday x hour

ACTIVITY_BY_WEEKDAY_HOUR_SQL = """
WITH ev AS (
  SELECT CreaionDate AS t, CASE PostTypeId WHEN 1 THEN 'q' ELSE 'a' END AS kind
  FROM posts WHERE PostTypeId IN (1, 2) AND CreaionDate IS NOT NULL
  UNION ALL
  SELECT CreationDate, 'c' FROM comments WHERE CreationDate IS NOT NULL
),
grid AS (
  SELECT w::INTEGER AS weekday, h::INTEGER AS hour FROM range(1, 8) r(w), range(0, 24) s(h)
),
c AS (
  SELECT isodow(t) AS weekday, hour(t) AS hour,
         count(*) FILTER (WHERE kind = 'q') AS questions,
         count(*) FILTER (WHERE kind = 'a') AS answers,
         count(*) FILTER (WHERE kind = 'c') AS comments
  FROM ev GROUP BY 1, 2
)
SELECT g.weekday, g.hour, coalesce(c.questions, 0)::BIGINT AS questions,
       coalesce(c.answers, 0)::BIGINT AS answers, coalesce(c.comments, 0)::BIGINT AS comments
FROM grid g LEFT JOIN c ON c.weekday = g.weekday AND c.hour = g.hour
"""


def activity_by_weekday_hour(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Questions, answers and comments per UTC weekday (1 Monday .. 7 Sunday) and hour; 168 rows."""
    spark = posts.sparkSession
    ev = posts.where(F.col("PostTypeId").isin(1, 2) & F.col("CreaionDate").isNotNull()).select(
        F.col("CreaionDate").alias("t"), F.when(F.col("PostTypeId") == 1, "q").otherwise("a").alias("kind")
    ).unionByName(
        comments.where(F.col("CreationDate").isNotNull()).select(
            F.col("CreationDate").alias("t"), F.lit("c").alias("kind")
        )
    )
    # Zone-less values are UTC wall clock: weekday and hour read them directly.
    counts = ev.groupBy(
        ((F.dayofweek("t") + 5) % 7 + 1).alias("weekday"), F.hour("t").alias("hour")
    ).agg(
        F.count_if(F.col("kind") == "q").alias("questions"),
        F.count_if(F.col("kind") == "a").alias("answers"),
        F.count_if(F.col("kind") == "c").alias("comments"),
    )
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return grid.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("questions", "answers", "comments")],
    )


def run_activity_by_weekday_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return activity_by_weekday_hour(raw["posts"], raw["comments"])


# ---------------------------------------------------------------------------- reconciliations

ANSWER_COUNT_RECONCILIATION_SQL = """
WITH a AS (SELECT ParentId, count(*) AS n FROM posts WHERE PostTypeId = 2 GROUP BY 1)
SELECT q.Id AS post_id, coalesce(q.AnswerCount, 0)::INTEGER AS stored, coalesce(a.n, 0)::BIGINT AS actual
FROM posts q LEFT JOIN a ON a.ParentId = q.Id
WHERE q.PostTypeId = 1 AND coalesce(q.AnswerCount, 0) <> coalesce(a.n, 0)
"""


def answer_count_reconciliation(posts: DataFrame) -> DataFrame:
    """Questions whose stored AnswerCount differs from the answers present."""
    counts = answers(posts).groupBy(F.col("ParentId").alias("Id")).agg(F.count("*").alias("actual"))
    out = questions(posts).join(counts, "Id", "left").select(
        F.col("Id").alias("post_id"),
        F.coalesce("AnswerCount", F.lit(0)).cast("int").alias("stored"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    )
    return out.where(F.col("stored") != F.col("actual"))


def run_answer_count_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return answer_count_reconciliation(RawTables(spark, raw_dir)["posts"])


COMMENT_COUNT_RECONCILIATION_SQL = """
WITH c AS (SELECT PostId, count(*) AS n FROM comments GROUP BY 1)
SELECT p.Id AS post_id, coalesce(p.CommentCount, 0)::INTEGER AS stored, coalesce(c.n, 0)::BIGINT AS actual
FROM posts p LEFT JOIN c ON c.PostId = p.Id
WHERE p.PostTypeId IN (1, 2) AND coalesce(p.CommentCount, 0) <> coalesce(c.n, 0)
"""


def comment_count_reconciliation(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Questions and answers whose stored CommentCount differs from the comments present."""
    counts = comments.groupBy(F.col("PostId").alias("Id")).agg(F.count("*").alias("actual"))
    out = posts.where(F.col("PostTypeId").isin(1, 2)).join(counts, "Id", "left").select(
        F.col("Id").alias("post_id"),
        F.coalesce("CommentCount", F.lit(0)).cast("int").alias("stored"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    )
    return out.where(F.col("stored") != F.col("actual"))


def run_comment_count_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return comment_count_reconciliation(raw["posts"], raw["comments"])


SCORE_RECONCILIATION_SQL = """
WITH v AS (SELECT DISTINCT Id, PostId, VoteTypeId FROM votes WHERE VoteTypeId IN (2, 3)),
s AS (SELECT PostId, sum(CASE WHEN VoteTypeId = 2 THEN 1 ELSE -1 END) AS vote_score FROM v GROUP BY 1)
SELECT p.Id AS post_id, coalesce(p.Score, 0)::INTEGER AS stored_score,
       coalesce(s.vote_score, 0)::BIGINT AS vote_score,
       (coalesce(p.Score, 0) - coalesce(s.vote_score, 0))::BIGINT AS difference
FROM posts p LEFT JOIN s ON s.PostId = p.Id
WHERE p.PostTypeId IN (1, 2) AND coalesce(p.Score, 0) <> coalesce(s.vote_score, 0)
"""


def score_reconciliation(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Posts whose stored Score differs from distinct upvotes minus downvotes."""
    v = distinct_votes(votes.where(F.col("VoteTypeId").isin(2, 3)), ["PostId", "VoteTypeId"])
    s = v.groupBy(F.col("PostId").alias("Id")).agg(
        F.sum(F.when(F.col("VoteTypeId") == 2, 1).otherwise(-1)).cast("long").alias("vote_score")
    )
    out = posts.where(F.col("PostTypeId").isin(1, 2)).join(s, "Id", "left").select(
        F.col("Id").alias("post_id"),
        F.coalesce("Score", F.lit(0)).cast("int").alias("stored_score"),
        F.coalesce("vote_score", F.lit(0)).cast("long").alias("vote_score"),
    )
    out = out.withColumn("difference", F.col("stored_score").cast("long") - F.col("vote_score"))
    return out.where(F.col("difference") != 0)


def run_score_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return score_reconciliation(raw["posts"], raw["votes"])


TAG_USAGE_RECONCILIATION_SQL = f"""
WITH {POSTS_TAGS_CTE_SQL},
c AS (
  SELECT pt.tag_id, count(DISTINCT pt.post_id) AS n FROM posts_tags pt
  JOIN posts p ON p.Id = pt.post_id AND p.PostTypeId = 1 GROUP BY 1
)
SELECT t.TagName AS tag_name, coalesce(t.Count, 0)::INTEGER AS stored_count,
       coalesce(c.n, 0)::BIGINT AS current_questions,
       (coalesce(t.Count, 0) - coalesce(c.n, 0))::BIGINT AS difference
FROM tags t LEFT JOIN c ON c.tag_id = t.Id
"""


def tag_usage_reconciliation(raw: RawTables) -> DataFrame:
    """Each tag's stored usage count against the questions currently carrying it."""
    counts = _tagged_questions(raw).groupBy("tag_id").agg(F.count("*").alias("current_questions"))
    t = raw["tags"]
    out = t.join(counts, t["Id"] == counts["tag_id"], "left").select(
        F.col("TagName").alias("tag_name"),
        F.coalesce("Count", F.lit(0)).cast("int").alias("stored_count"),
        F.coalesce("current_questions", F.lit(0)).cast("long").alias("current_questions"),
    )
    return out.withColumn("difference", F.col("stored_count").cast("long") - F.col("current_questions"))


def run_tag_usage_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tag_usage_reconciliation(RawTables(spark, raw_dir))


# ---------------------------------------------------------------------------- history

COMMUNITY_USER_SHARE_BY_MONTH_SQL = """
WITH h AS (SELECT DISTINCT Id, CreationDate, UserId FROM posthistory WHERE CreationDate IS NOT NULL)
SELECT strftime(CreationDate, '%Y-%m') AS month, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE UserId = -1)::BIGINT AS community_events,
       (count(*) FILTER (WHERE UserId = -1))::DOUBLE / count(*) AS community_share
FROM h GROUP BY 1
"""


def community_user_share_by_month(posthistory: DataFrame, system_user: int = -1) -> DataFrame:
    """Share of distinct history events per UTC month made by the system user."""
    h = distinct_history(posthistory.where(F.col("CreationDate").isNotNull()), ["CreationDate", "UserId"])
    return h.groupBy(month_of_naive("CreationDate").alias("month")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("UserId") == system_user).alias("community_events"),
        (F.count_if(F.col("UserId") == system_user) / F.count("*")).cast("double").alias("community_share"),
    )


def run_community_user_share_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return community_user_share_by_month(RawTables(spark, raw_dir)["posthistory"])


CURRENT_POST_BODIES_SQL = """
WITH h AS (
  SELECT DISTINCT Id, PostId, CreationDate, Text FROM posthistory
  WHERE PostHistoryTypeId IN (2, 5, 8) AND PostId IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY PostId ORDER BY CreationDate DESC NULLS LAST, Id DESC) AS rn,
         count(*) OVER (PARTITION BY PostId) AS revisions
  FROM h
)
SELECT PostId AS post_id, Text AS body, date_trunc('second', CreationDate) AS revised_time,
       revisions::BIGINT AS revisions
FROM r WHERE rn = 1
"""


def current_post_bodies(posthistory: DataFrame) -> DataFrame:
    """Each post's current body by its revision log, with the number of body revisions."""
    h = distinct_history(
        posthistory.where(F.col("PostHistoryTypeId").isin(2, 5, 8) & F.col("PostId").isNotNull()),
        ["PostId", "CreationDate", "Text"],
    )
    agg = h.groupBy("PostId").agg(
        F.max(F.struct("CreationDate", "Id", "Text")).alias("latest"), F.count("*").alias("revisions")
    )
    return agg.select(
        F.col("PostId").alias("post_id"),
        F.col("latest.Text").alias("body"),
        naive_to_utc("latest.CreationDate").alias("revised_time"),
        F.col("revisions").cast("long"),
    )


def run_current_post_bodies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_post_bodies(RawTables(spark, raw_dir)["posthistory"])


POST_EDIT_ACTIVITY_SQL = """
WITH h AS (
  SELECT DISTINCT Id, PostId, PostHistoryTypeId, UserId, CreationDate FROM posthistory
  WHERE PostHistoryTypeId IN (4, 5, 6) AND PostId IS NOT NULL
)
SELECT PostId AS post_id,
       count(*) FILTER (WHERE PostHistoryTypeId = 4)::BIGINT AS title_edits,
       count(*) FILTER (WHERE PostHistoryTypeId = 5)::BIGINT AS body_edits,
       count(*) FILTER (WHERE PostHistoryTypeId = 6)::BIGINT AS tag_edits,
       count(DISTINCT UserId)::BIGINT AS editors,
       count(*) FILTER (WHERE UserId = -1)::BIGINT AS community_edits,
       date_trunc('second', max(CreationDate)) AS last_edit_time
FROM h GROUP BY 1
"""


def post_edit_activity(posthistory: DataFrame, system_user: int = -1) -> DataFrame:
    """Per post: title, body and tag edits, distinct editors, system-user edits, last edit."""
    h = distinct_history(
        posthistory.where(F.col("PostHistoryTypeId").isin(4, 5, 6) & F.col("PostId").isNotNull()),
        ["PostId", "PostHistoryTypeId", "UserId", "CreationDate"],
    )
    t = F.col("PostHistoryTypeId")
    return h.groupBy(F.col("PostId").alias("post_id")).agg(
        F.count_if(t == 4).alias("title_edits"),
        F.count_if(t == 5).alias("body_edits"),
        F.count_if(t == 6).alias("tag_edits"),
        F.count_distinct("UserId").alias("editors"),
        F.count_if(F.col("UserId") == system_user).alias("community_edits"),
        naive_to_utc(F.max("CreationDate")).alias("last_edit_time"),
    )


def run_post_edit_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return post_edit_activity(RawTables(spark, raw_dir)["posthistory"])


# ---------------------------------------------------------------------------- badges

FIRST_BADGE_GRANTS_SQL = """
SELECT UserId AS user_id, Name AS badge_name, count(*)::BIGINT AS grants,
       date_trunc('second', min(Date)) AS first_granted_time
FROM badges WHERE UserId IS NOT NULL AND Name IS NOT NULL GROUP BY 1, 2
"""


def first_badge_grants(badges: DataFrame) -> DataFrame:
    """Per user and exact badge name: number of grants and the first grant time."""
    b = badges.where(F.col("UserId").isNotNull() & F.col("Name").isNotNull())
    return b.groupBy(F.col("UserId").alias("user_id"), F.col("Name").alias("badge_name")).agg(
        F.count("*").alias("grants"), naive_to_utc(F.min("Date")).alias("first_granted_time")
    )


def run_first_badge_grants(spark: SparkSession, raw_dir: str) -> DataFrame:
    return first_badge_grants(RawTables(spark, raw_dir)["badges"])


# ---------------------------------------------------------------------------- activity

# Activity types: post types and vote types mapped to activity names.
POST_ACTIVITY_TYPES = {1: "Question", 2: "Answer"}
VOTE_ACTIVITY_TYPES = {2: "Upvote", 3: "Downvote", 5: "Favorite", 8: "Bounty"}


def code_names(column: str, mapping: dict[int, str]) -> F.Column:
    """The name of each code of ``column`` (NULL for codes outside ``mapping``)."""
    expr = None
    for code, name in mapping.items():
        expr = F.when(F.col(column) == code, name) if expr is None else expr.when(F.col(column) == code, name)
    return expr


def clean_activities(posts_clean: DataFrame, votes_clean: DataFrame) -> DataFrame:
    """(activity_type, activity_id, user_id, post_id, activity_time) over clean posts and votes."""
    p = posts_clean.select(
        code_names("post_type_id", POST_ACTIVITY_TYPES).alias("activity_type"),
        F.col("post_id").alias("activity_id"), F.col("owner_user_id").alias("user_id"),
        "post_id", F.col("created_time").alias("activity_time"),
    )
    v = votes_clean.select(
        code_names("vote_type_id", VOTE_ACTIVITY_TYPES).alias("activity_type"),
        F.col("vote_id").alias("activity_id"), "user_id", "post_id",
        F.col("created_time").alias("activity_time"),
    )
    return p.unionByName(v)


def raw_activities(raw: RawTables) -> DataFrame:
    """The activities of the clean layer, built straight from the raw exports."""
    posts_clean = clean_posts(raw["posts"])
    votes_clean = clean_votes(raw["votes"], clean_vote_types(raw.spark), raw["posts"])
    return clean_activities(posts_clean, votes_clean)


MONTHLY_ACTIVITY_SUMMARY_SQL = """
WITH p AS (SELECT Id FROM posts WHERE PostTypeId IN (1, 2)),
acts AS (
  SELECT CASE PostTypeId WHEN 1 THEN 'Question' ELSE 'Answer' END AS activity_type,
         OwnerUserId AS user_id, CreaionDate AS t
  FROM posts WHERE PostTypeId IN (1, 2)
  UNION ALL
  SELECT CASE VoteTypeId WHEN 2 THEN 'Upvote' WHEN 3 THEN 'Downvote' WHEN 5 THEN 'Favorite' ELSE 'Bounty' END,
         UserId, CAST(CreationDate AS TIMESTAMP)
  FROM (SELECT DISTINCT * FROM votes) v
  WHERE VoteTypeId IN (2, 3, 5, 8) AND PostId IN (SELECT Id FROM p)
)
SELECT strftime(t, '%Y-%m') AS month, activity_type, count(*)::BIGINT AS activities,
       count(DISTINCT user_id)::BIGINT AS active_users
FROM acts WHERE t IS NOT NULL GROUP BY 1, 2
"""


def monthly_activity_summary(activities: DataFrame) -> DataFrame:
    """Activities and distinct active users per UTC month and activity type."""
    a = activities.where(F.col("activity_time").isNotNull())
    return a.groupBy(utc_month_label("activity_time").alias("month"), "activity_type").agg(
        F.count("*").alias("activities"), F.count_distinct("user_id").alias("active_users")
    )


def run_monthly_activity_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return monthly_activity_summary(raw_activities(RawTables(spark, raw_dir)))


USER_CONTRIBUTION_SUMMARY_SQL = """
WITH acc AS (
  SELECT a.OwnerUserId AS u FROM posts a JOIN posts q ON q.Id = a.ParentId AND q.AcceptedAnswerId = a.Id
  WHERE a.PostTypeId = 2
),
v AS (SELECT DISTINCT Id, UserId FROM votes)
SELECT u.Id AS user_id,
  (SELECT count(*) FROM posts p WHERE p.PostTypeId = 1 AND p.OwnerUserId = u.Id)::BIGINT AS questions,
  (SELECT count(*) FROM posts p WHERE p.PostTypeId = 2 AND p.OwnerUserId = u.Id)::BIGINT AS answers,
  (SELECT count(*) FROM acc WHERE acc.u = u.Id)::BIGINT AS accepted_answers,
  (SELECT count(*) FROM comments c WHERE c.UserId = u.Id)::BIGINT AS comments,
  (SELECT count(*) FROM badges b WHERE b.UserId = u.Id)::BIGINT AS badges,
  (SELECT count(*) FROM v WHERE v.UserId = u.Id)::BIGINT AS signed_votes
FROM users u
"""


def user_contribution_summary(raw: RawTables) -> DataFrame:
    """Per raw user: questions, answers, accepted answers, comments, badges and signed votes.

    All contributions are unioned into one narrow (user, kind) stream and counted in a
    single partially aggregated shuffle, then joined once to users.
    """
    posts = raw["posts"]
    kinds = [
        posts.where(F.col("PostTypeId").isin(1, 2)).select(
            F.col("OwnerUserId").alias("user_id"),
            F.when(F.col("PostTypeId") == 1, "questions").otherwise("answers").alias("kind"),
        ),
        accepted_answers(posts).select(F.col("OwnerUserId").alias("user_id"), F.lit("accepted_answers").alias("kind")),
        raw["comments"].select(F.col("UserId").alias("user_id"), F.lit("comments").alias("kind")),
        raw["badges"].select(F.col("UserId").alias("user_id"), F.lit("badges").alias("kind")),
        distinct_votes(raw["votes"].where(F.col("UserId").isNotNull()), ["UserId"]).select(
            F.col("UserId").alias("user_id"), F.lit("signed_votes").alias("kind")
        ),
    ]
    ev = kinds[0]
    for k in kinds[1:]:
        ev = ev.unionByName(k)
    names = ["questions", "answers", "accepted_answers", "comments", "badges", "signed_votes"]
    counts = ev.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.count_if(F.col("kind") == n).alias(n) for n in names]
    )
    users = raw["users"].select(F.col("Id").alias("user_id"))
    return users.join(counts, "user_id", "left").select(
        "user_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def run_user_contribution_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return user_contribution_summary(RawTables(spark, raw_dir))


USER_RETENTION_COHORTS_SQL = """
WITH u AS (
  SELECT Id, date_trunc('month', CreationDate) AS cohort FROM users WHERE CreationDate IS NOT NULL
),
act AS (
  SELECT DISTINCT user_id, date_trunc('month', t) AS m FROM (
    SELECT OwnerUserId AS user_id, CreaionDate AS t FROM posts
    UNION ALL SELECT UserId, CreationDate FROM comments
  ) WHERE user_id IS NOT NULL AND t IS NOT NULL
),
sizes AS (SELECT cohort, count(*) AS n FROM u GROUP BY 1),
j AS (
  SELECT u.cohort, (date_diff('month', u.cohort, act.m))::INTEGER AS months_after, act.user_id
  FROM act JOIN u ON u.Id = act.user_id
)
SELECT strftime(j.cohort, '%Y-%m') AS cohort_month, j.months_after, s.n::BIGINT AS cohort_size,
       count(DISTINCT j.user_id)::BIGINT AS active_users
FROM j JOIN sizes s ON s.cohort = j.cohort
WHERE j.months_after >= 0
GROUP BY 1, 2, 3
"""


def user_retention_cohorts(raw: RawTables) -> DataFrame:
    """Per sign-up month: users active (posting or commenting) n calendar months later."""
    users = raw["users"].where(F.col("CreationDate").isNotNull()).select(
        F.col("Id").alias("user_id"), F.trunc(F.to_date("CreationDate"), "month").alias("cohort")
    )
    acts = raw["posts"].select(F.col("OwnerUserId").alias("user_id"), F.col("CreaionDate").alias("t")).unionByName(
        raw["comments"].select(F.col("UserId").alias("user_id"), F.col("CreationDate").alias("t"))
    )
    active_months = (
        acts.where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
        .select("user_id", F.trunc(F.to_date("t"), "month").alias("m"))
        .distinct()
    )
    j = active_months.join(users, "user_id").select(
        "cohort", "user_id",
        (
            (F.year("m") - F.year("cohort")) * 12 + F.month("m") - F.month("cohort")
        ).cast("int").alias("months_after"),
    ).where(F.col("months_after") >= 0)
    sizes = users.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active = j.groupBy("cohort", "months_after").agg(F.count("*").alias("active_users"))
    return active.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_after", "cohort_size", "active_users"
    )


def run_user_retention_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return user_retention_cohorts(RawTables(spark, raw_dir))


# ---------------------------------------------------------------------------- tags

TAG_MONTHLY_QUESTION_COUNTS_SQL = f"""
WITH {POSTS_TAGS_CTE_SQL}
SELECT pt.tag_name, strftime(p.CreaionDate, '%Y-%m') AS month, count(DISTINCT p.Id)::BIGINT AS questions
FROM posts_tags pt JOIN posts p ON p.Id = pt.post_id
WHERE p.PostTypeId = 1 AND p.CreaionDate IS NOT NULL
GROUP BY 1, 2
"""


def _tagged_questions_with_time(raw: RawTables) -> DataFrame:
    tq = _tagged_questions(raw)
    q = questions(raw["posts"]).where(F.col("CreaionDate").isNotNull()).select(
        F.col("Id").alias("post_id"), "CreaionDate"
    )
    return tq.join(q, "post_id")


def tag_monthly_question_counts(raw: RawTables) -> DataFrame:
    """Questions created per UTC month that currently carry each tag."""
    t = _tagged_questions_with_time(raw)
    return t.groupBy("tag_name", month_of_naive("CreaionDate").alias("month")).agg(
        F.count("*").alias("questions")
    )


def run_tag_monthly_question_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tag_monthly_question_counts(RawTables(spark, raw_dir))


APPROX_TOP_TAGS_BY_MONTH_SQL = f"""
WITH {POSTS_TAGS_CTE_SQL},
c AS (
  SELECT strftime(p.CreaionDate, '%Y-%m') AS month, pt.tag_name, count(DISTINCT p.Id) AS questions
  FROM posts_tags pt JOIN posts p ON p.Id = pt.post_id
  WHERE p.PostTypeId = 1 AND p.CreaionDate IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY questions DESC, tag_name) AS rn FROM c)
SELECT month, tag_name, questions::BIGINT AS questions FROM r WHERE rn <= 10
"""


def approx_top_tags_by_month(raw: RawTables, k: int = 10) -> DataFrame:
    """The ``k`` most used tags among each month's new questions.

    Counts per (month, tag) are bounded by months x vocabulary and computed exactly with
    partial aggregation, which is cheaper than any sketch here; ties go to the smaller name.
    """
    counts = tag_monthly_question_counts(raw)
    w = Window.partitionBy("month").orderBy(F.col("questions").desc(), F.col("tag_name"))
    return counts.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).select(
        "month", "tag_name", "questions"
    )


def run_approx_top_tags_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_top_tags_by_month(RawTables(spark, raw_dir))


UNANSWERED_QUESTIONS_BY_TAG_SQL = f"""
WITH {POSTS_TAGS_CTE_SQL},
answered AS (SELECT DISTINCT ParentId AS Id FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL)
SELECT pt.tag_name, count(DISTINCT p.Id)::BIGINT AS questions,
       count(DISTINCT p.Id) FILTER (WHERE a.Id IS NULL)::BIGINT AS unanswered,
       (count(DISTINCT p.Id) FILTER (WHERE a.Id IS NULL))::DOUBLE / count(DISTINCT p.Id) AS unanswered_share
FROM posts_tags pt JOIN posts p ON p.Id = pt.post_id AND p.PostTypeId = 1
LEFT JOIN answered a ON a.Id = p.Id
GROUP BY 1
"""


def unanswered_questions_by_tag(raw: RawTables) -> DataFrame:
    """Per tag: its questions and how many of them have no answer at all."""
    answered = (
        answers(raw["posts"]).where(F.col("ParentId").isNotNull())
        .select(F.col("ParentId").alias("post_id")).distinct().withColumn("answered", F.lit(True))
    )
    t = _tagged_questions(raw).join(answered, "post_id", "left")
    return t.groupBy("tag_name").agg(
        F.count("*").alias("questions"),
        F.count_if(F.col("answered").isNull()).alias("unanswered"),
    ).withColumn("unanswered_share", (F.col("unanswered") / F.col("questions")).cast("double"))


def run_unanswered_questions_by_tag(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unanswered_questions_by_tag(RawTables(spark, raw_dir))


ANSWER_SCORE_BY_ACCEPTANCE_SQL = f"""
WITH {POSTS_TAGS_CTE_SQL},
tagged AS (SELECT DISTINCT post_id, tag_name FROM posts_tags),
a AS (
  SELECT ParentId, coalesce(Score, 0) AS score,
         Id IN (SELECT AcceptedAnswerId FROM posts WHERE AcceptedAnswerId IS NOT NULL) AS accepted
  FROM posts WHERE PostTypeId = 2
)
SELECT t.tag_name, count(*) FILTER (WHERE a.accepted)::BIGINT AS accepted_answers,
       count(*) FILTER (WHERE NOT a.accepted)::BIGINT AS other_answers,
       avg(a.score) FILTER (WHERE a.accepted) AS accepted_average_score,
       avg(a.score) FILTER (WHERE NOT a.accepted) AS other_average_score
FROM a JOIN posts q ON q.Id = a.ParentId AND q.PostTypeId = 1 JOIN tagged t ON t.post_id = q.Id
GROUP BY 1
"""


def answer_score_by_acceptance(raw: RawTables) -> DataFrame:
    """Per tag: how many answers to its questions were accepted or not, and the mean score of each.

    An answer is accepted if any post names it as its accepted answer; a NULL score counts as 0.
    Answers are added up per question before they meet its tags, so none is copied once per tag.
    """
    posts = raw["posts"]
    scored = answers(posts).where(F.col("ParentId").isNotNull()).select(
        "Id", F.col("ParentId").alias("post_id"), F.coalesce(F.col("Score"), F.lit(0)).alias("score")
    )
    flagged = flag_referenced(scored, "Id", posts, "AcceptedAnswerId", "accepted")
    accepted = F.col("accepted")
    per_question = flagged.groupBy("post_id").agg(
        F.count_if(accepted).alias("accepted_answers"),
        F.count_if(~accepted).alias("other_answers"),
        F.sum(F.when(accepted, F.col("score"))).alias("accepted_score"),
        F.sum(F.when(~accepted, F.col("score"))).alias("other_score"),
    )
    totals = _tagged_questions(raw).join(per_question, "post_id").groupBy("tag_name").agg(
        *[F.sum(c).alias(c) for c in ("accepted_answers", "other_answers", "accepted_score", "other_score")]
    )
    return totals.select(
        "tag_name", "accepted_answers", "other_answers",
        F.try_divide("accepted_score", "accepted_answers").alias("accepted_average_score"),
        F.try_divide("other_score", "other_answers").alias("other_average_score"),
    )


def run_answer_score_by_acceptance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return answer_score_by_acceptance(RawTables(spark, raw_dir))


TAG_COOCCURRENCE_SQL = f"""
WITH {POSTS_TAGS_CTE_SQL},
q AS (SELECT pt.post_id, pt.tag_name FROM posts_tags pt JOIN posts p ON p.Id = pt.post_id AND p.PostTypeId = 1)
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(DISTINCT a.post_id)::BIGINT AS questions
FROM q a JOIN q b ON a.post_id = b.post_id AND a.tag_name < b.tag_name
GROUP BY 1, 2
"""


def tag_cooccurrence(raw: RawTables) -> DataFrame:
    """Questions carrying each unordered pair of different tags.

    The self join is per question, whose tags are distinct items of a fixed vocabulary,
    so the pairs one question contributes are bounded by the vocabulary, not the data.
    Tag names are compared by code point (binary string order).
    """
    t = _tagged_questions(raw).select("post_id", "tag_name")
    a, b = t.alias("a"), t.alias("b")
    pairs = a.join(b, (F.col("a.post_id") == F.col("b.post_id")) & (F.col("a.tag_name") < F.col("b.tag_name")))
    return pairs.groupBy(F.col("a.tag_name").alias("tag_a"), F.col("b.tag_name").alias("tag_b")).agg(
        F.count("*").alias("questions")
    )


def run_tag_cooccurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tag_cooccurrence(RawTables(spark, raw_dir))


TOP_ANSWERERS_PER_TAG_SQL = f"""
WITH {POSTS_TAGS_CTE_SQL},
acc AS (
  SELECT a.OwnerUserId AS user_id, a.ParentId AS qid FROM posts a
  JOIN posts q ON q.Id = a.ParentId AND q.AcceptedAnswerId = a.Id
  WHERE a.PostTypeId = 2 AND a.OwnerUserId IS NOT NULL
),
c AS (
  SELECT pt.tag_name, acc.user_id, count(*) AS accepted_answers
  FROM acc JOIN (SELECT DISTINCT post_id, tag_name FROM posts_tags) pt ON pt.post_id = acc.qid GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY tag_name ORDER BY accepted_answers DESC, user_id) AS rank FROM c)
SELECT tag_name, rank::INTEGER AS rank, user_id, accepted_answers::BIGINT AS accepted_answers
FROM r WHERE rank <= 10
"""


def top_answerers_per_tag(raw: RawTables, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` users with most accepted answers on questions carrying it.

    Ranking uses ``row_number`` with a limit, which Spark turns into a partial top-k
    before the shuffle, so a popular tag never sorts all its users in one task.
    """
    posts = raw["posts"]
    acc = accepted_answers(posts).where(F.col("OwnerUserId").isNotNull()).select(
        F.col("OwnerUserId").alias("user_id"), F.col("ParentId").alias("post_id")
    )
    pt = clean_posts_tags(raw["posthistory"], raw["tags"])
    names = raw["tags"].select(F.col("Id").alias("tag_id"), F.col("TagName").alias("tag_name"))
    # Two tags may share a name; a question counts once for it.
    tagged = acc.join(pt.join(names, "tag_id").select("post_id", "tag_name").distinct(), "post_id")
    counts = tagged.groupBy("tag_name", "user_id").agg(F.count("*").alias("accepted_answers"))
    w = Window.partitionBy("tag_name").orderBy(F.col("accepted_answers").desc(), F.col("user_id"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "tag_name", "rank", "user_id", "accepted_answers"
    )


def run_top_answerers_per_tag(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_answerers_per_tag(RawTables(spark, raw_dir))


# ---------------------------------------------------------------------------- answer lags

FIRST_ANSWER_LAG_BY_TAG_SQL = f"""
WITH {POSTS_TAGS_CTE_SQL},
fa AS (
  SELECT ParentId, min(date_trunc('second', CreaionDate)) AS t FROM posts
  WHERE PostTypeId = 2 AND CreaionDate IS NOT NULL GROUP BY 1
),
lag AS (
  SELECT q.Id, (epoch(fa.t) - epoch(date_trunc('second', q.CreaionDate))) / 60.0 AS minutes
  FROM posts q JOIN fa ON fa.ParentId = q.Id
  WHERE q.PostTypeId = 1 AND q.CreaionDate IS NOT NULL
)
SELECT pt.tag_name, count(*)::BIGINT AS answered_questions, median(lag.minutes)::DOUBLE AS median_minutes
FROM lag JOIN posts_tags pt ON pt.post_id = lag.Id GROUP BY 1
"""


def answered_question_lags(posts: DataFrame) -> DataFrame:
    """(post_id, CreaionDate, lag_seconds) for questions with at least one timed answer."""
    fa = (
        answers(posts).where(F.col("CreaionDate").isNotNull() & F.col("ParentId").isNotNull())
        .groupBy(F.col("ParentId").alias("post_id"))
        .agg(F.min("CreaionDate").alias("first_answer_at"))
    )
    q = questions(posts).where(F.col("CreaionDate").isNotNull()).select(F.col("Id").alias("post_id"), "CreaionDate")
    lag = F.unix_seconds(naive_to_utc("first_answer_at")) - F.unix_seconds(naive_to_utc("CreaionDate"))
    return q.join(fa, "post_id").select("post_id", "CreaionDate", lag.alias("lag_seconds"))


def exact_median(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for even counts).

    Rows are numbered 1..N in (group, value) order by ``surrogate_key``, which range-
    partitions on both columns, so a group holding a third of all rows is spread over
    many tasks instead of sorted in one.  A row's rank inside its group is its number
    minus the group's first number; only the one or two middle ranks are kept.  Returns
    (group, __count, out).
    """
    numbered = surrogate_key(df.select(group, value), [group, value], "__pos")
    bounds = numbered.groupBy(group).agg(F.min("__pos").alias("__start"), F.count("*").alias("__count"))
    ranked = numbered.join(bounds, group).withColumn("__rank", F.col("__pos") - F.col("__start") + 1)
    lo = F.floor((F.col("__count") + 1) / 2)
    hi = F.floor(F.col("__count") / 2) + 1
    middle = ranked.where((F.col("__rank") == lo) | (F.col("__rank") == hi))
    return middle.groupBy(group).agg(
        F.first("__count").alias("__count"),
        ((F.min(F.when(F.col("__rank") == lo, F.col(value))) + F.min(F.when(F.col("__rank") == hi, F.col(value))))
         / 2.0).alias(out),
    )


def first_answer_lag_by_tag(raw: RawTables) -> DataFrame:
    """Median minutes from question to first answer, per current tag."""
    lags = answered_question_lags(raw["posts"]).select(
        "post_id", (F.col("lag_seconds") / 60.0).alias("minutes")
    )
    tagged = lags.join(_tagged_questions(raw), "post_id")
    med = exact_median(tagged, "tag_name", "minutes", "median_minutes")
    return med.select(
        "tag_name", F.col("__count").cast("long").alias("answered_questions"),
        F.col("median_minutes").cast("double"),
    )


def run_first_answer_lag_by_tag(spark: SparkSession, raw_dir: str) -> DataFrame:
    return first_answer_lag_by_tag(RawTables(spark, raw_dir))


def approx_answer_lag_quantiles(posts: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of minutes to first answer, per month.

    ``percentile_approx`` keeps a bounded sketch per month, so its rank error is about
    1/accuracy of the month's count whatever the data size.
    """
    lags = answered_question_lags(posts).select(
        month_of_naive("CreaionDate").alias("month"), (F.col("lag_seconds") / 60.0).alias("minutes")
    )
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("month").agg(F.count("*").alias("answered"), q.alias("__q")).select(
        "month", "answered",
        F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p90"),
        F.col("__q")[2].cast("double").alias("p99"),
    )


def run_approx_answer_lag_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_answer_lag_quantiles(RawTables(spark, raw_dir)["posts"])


def approx_distinct_active_users_by_month(raw: RawTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with a post, comment or vote per UTC month (HyperLogLog++)."""
    acts = (
        raw["posts"].select(F.col("OwnerUserId").alias("user_id"), month_of_naive("CreaionDate").alias("month"))
        .unionByName(raw["comments"].select(F.col("UserId").alias("user_id"), month_of_naive("CreationDate").alias("month")))
        .unionByName(raw["votes"].select(F.col("UserId").alias("user_id"), F.date_format("CreationDate", "yyyy-MM").alias("month")))
    )
    acts = acts.where(F.col("user_id").isNotNull() & F.col("month").isNotNull())
    return acts.groupBy("month").agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))


def run_approx_distinct_active_users_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_distinct_active_users_by_month(RawTables(spark, raw_dir))


# ---------------------------------------------------------------------------- milestones

QUESTION_ANSWER_MILESTONES_SQL = """
WITH a AS (
  SELECT ParentId, min(date_trunc('second', CreaionDate)) AS first_answer_time, count(*) AS answers
  FROM posts WHERE PostTypeId = 2 GROUP BY 1
),
b AS (
  SELECT q.Id,
         date_trunc('second', q.CreaionDate) AS created_time,
         a.first_answer_time,
         date_trunc('second', acc.CreaionDate) AS accepted_answer_time,
         date_trunc('second', q.ClosedDate) AS closed_time,
         coalesce(a.answers, 0) AS answers
  FROM posts q
  LEFT JOIN a ON a.ParentId = q.Id
  LEFT JOIN posts acc ON acc.PostTypeId = 2 AND acc.Id = q.AcceptedAnswerId AND acc.ParentId = q.Id
  WHERE q.PostTypeId = 1
)
SELECT Id AS post_id, created_time, first_answer_time, accepted_answer_time, closed_time,
       answers::BIGINT AS answers,
       trunc((epoch(first_answer_time) - epoch(created_time)) / 60)::BIGINT AS created_to_first_answer,
       trunc((epoch(accepted_answer_time) - epoch(created_time)) / 60)::BIGINT AS created_to_accepted_answer,
       trunc((epoch(closed_time) - epoch(created_time)) / 60)::BIGINT AS created_to_closed
FROM b
"""


def question_answer_milestones(posts: DataFrame) -> DataFrame:
    """Per question: created, first answer, accepted answer and closed times with minute lags."""
    fa = first_answer_times(posts).withColumnRenamed("question_id", "Id")
    acc = answers(posts).select(
        F.col("Id").alias("AcceptedAnswerId"), F.col("ParentId").alias("Id"),
        F.col("CreaionDate").alias("accepted_at"),
    )
    q = questions(posts).select("Id", "AcceptedAnswerId", "CreaionDate", "ClosedDate")
    j = q.join(fa, "Id", "left").join(acc, ["Id", "AcceptedAnswerId"], "left")
    out = j.select(
        F.col("Id").alias("post_id"),
        naive_to_utc("CreaionDate").alias("created_time"),
        naive_to_utc("first_answer_at").alias("first_answer_time"),
        naive_to_utc("accepted_at").alias("accepted_answer_time"),
        naive_to_utc("ClosedDate").alias("closed_time"),
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"),
    )
    return out.withColumns(
        {
            "created_to_first_answer": minutes_between("created_time", "first_answer_time"),
            "created_to_accepted_answer": minutes_between("created_time", "accepted_answer_time"),
            "created_to_closed": minutes_between("created_time", "closed_time"),
        }
    )


def run_question_answer_milestones(spark: SparkSession, raw_dir: str) -> DataFrame:
    return question_answer_milestones(RawTables(spark, raw_dir)["posts"])


# ---------------------------------------------------------------------------- offsets

UTC_OFFSETS_SQL = """
SELECT Id AS post_id, date_trunc('second', CreaionDate) AS created_time,
       (epoch(timezone('America/New_York', timezone('UTC', date_trunc('second', CreaionDate)))::TIMESTAMP)
        - epoch(date_trunc('second', CreaionDate)))::INTEGER AS offset_seconds
FROM posts
"""


def utc_offsets(posts: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Seconds ``zone`` is ahead of UTC at each post's creation instant."""
    out = posts.select(F.col("Id").alias("post_id"), naive_to_utc("CreaionDate").alias("created_time"))
    return out.withColumn("offset_seconds", utc_offset("created_time", zone))


def run_utc_offsets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return utc_offsets(RawTables(spark, raw_dir)["posts"])


# ---------------------------------------------------------------------------- badges and closing

BADGE_GRANTS_BY_MONTH_SQL = """
SELECT strftime(Date, '%Y-%m') AS month, Name AS badge_name, count(*)::BIGINT AS grants,
       count(DISTINCT UserId)::BIGINT AS users
FROM badges WHERE Date IS NOT NULL AND Name IS NOT NULL GROUP BY 1, 2
"""


def badge_grants_by_month(badges: DataFrame) -> DataFrame:
    """Grants and distinct receiving users per UTC month and exact badge name."""
    b = badges.where(F.col("Date").isNotNull() & F.col("Name").isNotNull())
    return b.groupBy(month_of_naive("Date").alias("month"), F.col("Name").alias("badge_name")).agg(
        F.count("*").alias("grants"), F.count_distinct("UserId").alias("users")
    )


def run_badge_grants_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return badge_grants_by_month(RawTables(spark, raw_dir)["badges"])


CLOSED_QUESTION_SHARE_BY_MONTH_SQL = """
SELECT strftime(CreaionDate, '%Y-%m') AS month, count(*)::BIGINT AS questions,
       count(ClosedDate)::BIGINT AS closed, count(ClosedDate)::DOUBLE / count(*) AS closed_share,
       median(CASE WHEN ClosedDate IS NOT NULL
                   THEN (epoch(date_trunc('second', ClosedDate)) - epoch(date_trunc('second', CreaionDate))) / 86400.0
              END)::DOUBLE AS median_days_to_close
FROM posts WHERE PostTypeId = 1 AND CreaionDate IS NOT NULL GROUP BY 1
"""


def closed_question_share_by_month(posts: DataFrame) -> DataFrame:
    """Per UTC creation month: questions, how many were closed, and the median days to closing."""
    q = questions(posts).where(F.col("CreaionDate").isNotNull())
    counts = q.groupBy(month_of_naive("CreaionDate").alias("month")).agg(
        F.count("*").alias("questions"),
        F.count("ClosedDate").alias("closed"),
        (F.count("ClosedDate") / F.count("*")).cast("double").alias("closed_share"),
    )
    days = q.where(F.col("ClosedDate").isNotNull()).select(
        month_of_naive("CreaionDate").alias("month"),
        ((F.unix_seconds(naive_to_utc("ClosedDate")) - F.unix_seconds(naive_to_utc("CreaionDate"))) / 86400.0).alias("days"),
    )
    med = exact_median(days, "month", "days", "median_days_to_close").drop("__count")
    return counts.join(med, "month", "left").select(
        "month", "questions", "closed", "closed_share", F.col("median_days_to_close").cast("double")
    )


def run_closed_question_share_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return closed_question_share_by_month(RawTables(spark, raw_dir)["posts"])

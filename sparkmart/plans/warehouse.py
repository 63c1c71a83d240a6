"""The dimensional warehouse: 8 dimensions, a question-tag bridge and 3 facts.

Built from the published clean layer.  Calendar keys are arithmetic (``yyyyMMdd``,
``yyyyMM``, ``hhmm``) so facts never join the calendar dimensions; entity keys are
stable one-pass surrogate keys (distinct, positive, not consecutive).  The user, date, month and time dimensions carry an unknown
member (key -1) for missing users and times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from sparkmart.functions import minutes_between, utc_date, utc_date_key, utc_hour, utc_minute
from sparkmart.operators.relational import conform_schema, stable_key
from sparkmart.plans.loads import published_clean_layer
from sparkmart.plans.specs import WAREHOUSE_SPECS
from sparkmart.session import new_work_path
from sparkmart.sources.literal import literal_table
from sparkmart.sources.raw import RawTables

UNKNOWN_KEY = -1
UNKNOWN_DATE = "1900-01-01"

# Age band edges (lower edge inclusive): under 18, 18-24, 25-34, 35-44, 45-54, 55-64, 65 and over.
AGE_EDGES: tuple[int, ...] = (18, 25, 35, 45, 55, 65)
# Reputation band edges: under 10, 10-99, 100-999, 1000-9999, 10000 and over.
REPUTATION_EDGES: tuple[int, ...] = (10, 100, 1000, 10000)

# The six kinds of user activity: (key, name, description).
ACTIVITY_TYPES: tuple[tuple[int, str, str], ...] = (
    (1, "Question", "Posting a question"),
    (2, "Answer", "Posting an answer"),
    (3, "Upvote", "Voting a post up"),
    (4, "Downvote", "Voting a post down"),
    (5, "Favorite", "Marking a post as a favorite"),
    (6, "Bounty", "Offering a bounty on a post"),
)
POST_TYPE_ACTIVITY = {1: 1, 2: 2}
VOTE_TYPE_ACTIVITY = {2: 3, 3: 4, 5: 5, 8: 6}

# Parts of the day by starting hour.
TIME_OF_DAY: tuple[tuple[int, str], ...] = ((0, "Night"), (6, "Morning"), (12, "Afternoon"), (18, "Evening"))


def _conform(df: DataFrame, table: str) -> DataFrame:
    return conform_schema(df, WAREHOUSE_SPECS[table].schema)


def date_key(ts: Column | str, unknown: int | None = UNKNOWN_KEY) -> Column:
    """yyyyMMdd of the UTC date, or ``unknown`` for a NULL time."""
    k = utc_date_key(ts)
    return k if unknown is None else F.coalesce(k, F.lit(unknown))


def time_key(ts: Column | str, unknown: int | None = UNKNOWN_KEY) -> Column:
    """hour * 100 + minute in UTC, or ``unknown`` for a NULL time."""
    k = (utc_hour(ts) * 100 + utc_minute(ts)).cast("int")
    return k if unknown is None else F.coalesce(k, F.lit(unknown))


def _band(value: Column, edges: Sequence[int]) -> Column:
    """0 for NULL, else 1 + the number of edges at or below the value."""
    idx = F.lit(1)
    for e in edges:
        idx = idx + F.when(value >= e, 1).otherwise(0)
    return F.when(value.isNull(), 0).otherwise(idx)


def demographic_key(age: Column, reputation: Column, age_edges=AGE_EDGES, rep_edges=REPUTATION_EDGES) -> Column:
    return (_band(age, age_edges) * (len(rep_edges) + 2) + _band(reputation, rep_edges) + 1).cast("int")


def _band_labels(edges: Sequence[int]) -> list[str]:
    labels = ["Unknown", f"Under {edges[0]}"]
    labels += [f"{lo}-{hi - 1}" for lo, hi in zip(edges, edges[1:])]
    labels.append(f"{edges[-1]} and over")
    return labels


# ---------------------------------------------------------------------------- calendar


def clean_layer_times(layer) -> DataFrame:
    """Every non-NULL instant in the clean layer, as one column ``t``."""
    frames = []
    for df in layer.values():
        for f in df.schema.fields:
            if isinstance(f.dataType, TimestampType):
                frames.append(df.select(F.col(f.name).alias("t")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("t").isNotNull())


def date_dim(layer) -> DataFrame:
    """One row per UTC date from the layer's earliest to its latest time, plus the unknown member."""
    bounds = clean_layer_times(layer).agg(F.min(utc_date("t")).alias("lo"), F.max(utc_date("t")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("the_date")
    )
    d = F.col("the_date")
    known = days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"), d,
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_of_week"), F.date_format(d, "MMMM").alias("month_name"),
        F.when(F.dayofweek(d).isin(1, 7), "Weekend").otherwise("Weekday").alias("is_weekend"),
    )
    spark = days.sparkSession
    unknown = spark.createDataFrame(
        [(UNKNOWN_KEY, UNKNOWN_DATE, -1, -1, -1, "NA", "Unknown", "Unknown", "Unknown")],
        "date_key int, the_date string, day int, month int, year int, quarter string, "
        "day_of_week string, month_name string, is_weekend string",
    ).withColumn("the_date", F.to_date("the_date"))
    return _conform(known.unionByName(unknown), "date_dim")


def month_dim(dates: DataFrame) -> DataFrame:
    """One row per month of the calendar dimension, plus the unknown member."""
    known = dates.where(F.col("date_key") != UNKNOWN_KEY).select("year", "month").distinct()
    out = known.select(
        (F.col("year") * 100 + F.col("month")).cast("int").alias("month_key"),
        F.format_string("%04d-%02d", "year", "month").alias("month_year"),
        "month",
        F.concat(F.lit("Q"), ((F.col("month") + 2) / 3).cast("int").cast("string")).alias("quarter"),
        "year",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
    )
    unknown = dates.sparkSession.createDataFrame(
        [(UNKNOWN_KEY, "Unknown", -1, "NA", -1, "Unknown")],
        "month_key int, month_year string, month int, quarter string, year int, month_name string",
    )
    return _conform(out.unionByName(unknown), "month_dim")


def time_dim(spark: SparkSession) -> DataFrame:
    """1,440 minutes of the day plus the unknown member."""
    m = spark.range(24 * 60)
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    part = F.when(hour >= TIME_OF_DAY[-1][0], TIME_OF_DAY[-1][1])
    for start, name in reversed(TIME_OF_DAY[:-1]):
        part = part.when(hour >= start, name)
    out = m.select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        F.format_string("%02d:%02d:00", hour, minute).alias("the_time"),
        hour.alias("hour"), minute.alias("minute"), part.alias("time_of_day"),
    )
    unknown = spark.createDataFrame(
        [(UNKNOWN_KEY, "Unknown", -1, -1, "Unknown")],
        "time_key int, the_time string, hour int, minute int, time_of_day string",
    )
    return _conform(out.unionByName(unknown), "time_dim")


def user_demographic_dim(
    spark: SparkSession, age_edges: Sequence[int] = AGE_EDGES, rep_edges: Sequence[int] = REPUTATION_EDGES
) -> DataFrame:
    """Every pair of an age band and a reputation band, unknown bands included."""
    ages = _band_labels(age_edges)
    reps = _band_labels(rep_edges)
    rows = [
        (a * (len(rep_edges) + 2) + r + 1, ages[a], reps[r])
        for a in range(len(ages))
        for r in range(len(reps))
    ]
    return literal_table(spark, WAREHOUSE_SPECS["user_demographic_dim"].schema, rows)


def user_activity_type_dim(spark: SparkSession) -> DataFrame:
    return literal_table(spark, WAREHOUSE_SPECS["user_activity_type_dim"].schema, ACTIVITY_TYPES)


# ---------------------------------------------------------------------------- entities


def _keyed(df: DataFrame, natural_id: str, key: str, keys: DataFrame | None) -> DataFrame:
    """Add the dimension key: from ``keys`` (natural_id, key) where a load keeps them, else a fresh one."""
    if keys is None:
        return stable_key(df, natural_id, key)
    return df.join(keys.select(F.col("natural_id").alias(natural_id), F.col("key").alias(key)), natural_id)


def user_dim(users: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per clean user with current band and creation keys, plus the unknown user."""
    known = users.select(
        "user_id", "display_id", "display_name", "location",
        demographic_key(F.col("age"), F.col("reputation")).alias("current_user_demographic_key"),
        date_key("created_time").alias("created_date_key"),
        time_key("created_time").alias("created_time_key"),
    )
    keyed = _keyed(known, "user_id", "user_key", keys).select("user_key", *known.columns)
    # The unknown member's user_id lies below every real one, so it matches no user.
    unknown = users.agg((F.coalesce(F.min("user_id"), F.lit(0)) - 1).alias("user_id")).select(
        F.lit(UNKNOWN_KEY).cast("long").alias("user_key"), "user_id",
        F.lit(None).cast("long").alias("display_id"), F.lit("Unknown").alias("display_name"),
        F.lit(None).cast("string").alias("location"),
        demographic_key(F.lit(None), F.lit(None)).alias("current_user_demographic_key"),
        F.lit(UNKNOWN_KEY).alias("created_date_key"), F.lit(UNKNOWN_KEY).alias("created_time_key"),
    )
    return _conform(keyed.unionByName(unknown, allowMissingColumns=False), "user_dim")


def post_dim(posts: DataFrame, post_types: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per clean question and answer with its type name and creation keys."""
    names = F.broadcast(post_types.select("post_type_id", F.col("name").alias("post_type")))
    p = posts.join(names, "post_type_id").select(
        "post_id", "post_type", "title", "body",
        date_key("created_time").alias("created_date_key"),
        time_key("created_time").alias("created_time_key"),
    )
    return _conform(_keyed(p, "post_id", "post_key", keys), "post_dim")


def tag_dim(tags: DataFrame) -> DataFrame:
    return _conform(stable_key(tags, "tag_id", "tag_key"), "tag_dim")


def question_post_tag_bridge(posts_tags: DataFrame, posts_dim: DataFrame, tags_dim: DataFrame) -> DataFrame:
    """(question_post_key, tag_key) for current tags of published questions."""
    q = posts_dim.where(F.col("post_type") == "Question").select("post_id", F.col("post_key").alias("question_post_key"))
    out = posts_tags.select("post_id", "tag_id").join(q, "post_id").join(tags_dim.select("tag_id", "tag_key"), "tag_id")
    return _conform(out, "question_post_tag_bridge")


# ---------------------------------------------------------------------------- facts


def _map_codes(column: str, mapping: dict[int, int]) -> Column:
    expr = None
    for code, key in mapping.items():
        expr = F.when(F.col(column) == code, key) if expr is None else expr.when(F.col(column) == code, key)
    return expr.cast("int")


def _with_user(df: DataFrame, actor: str, users_dim: DataFrame, key_out: str, demo_out: str) -> DataFrame:
    """Attach the actor's user key and demographic key, or the unknown user's.

    Rows without an actor skip the join: most votes carry no user, and sending those
    NULL keys through a shuffle join would pile them into one task.
    """
    unknown_demo = demographic_key(F.lit(None), F.lit(None))
    dims = users_dim.where(F.col("user_key") != UNKNOWN_KEY).select(
        F.col("user_id").alias("__uid"), F.col("user_key").alias(key_out),
        F.col("current_user_demographic_key").alias(demo_out),
    )
    with_actor = df.where(F.col(actor).isNotNull())
    joined = with_actor.join(dims, with_actor[actor] == dims["__uid"], "left").drop("__uid")
    no_actor = df.where(F.col(actor).isNull()).withColumns(
        {key_out: F.lit(None).cast("long"), demo_out: F.lit(None).cast("int")}
    )
    out = joined.unionByName(no_actor)
    return out.withColumns(
        {
            key_out: F.coalesce(F.col(key_out), F.lit(UNKNOWN_KEY).cast("long")),
            demo_out: F.coalesce(F.col(demo_out), unknown_demo),
        }
    )


def activities(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """(actor, post_id, user_activity_type_key, t, user_activity_id): each clean post and each clean vote."""
    return posts.select(
        F.col("owner_user_id").alias("actor"), "post_id",
        _map_codes("post_type_id", POST_TYPE_ACTIVITY).alias("user_activity_type_key"),
        F.col("created_time").alias("t"), F.col("post_id").alias("user_activity_id"),
    ).unionByName(
        votes.select(
            F.col("user_id").alias("actor"), "post_id",
            _map_codes("vote_type_id", VOTE_TYPE_ACTIVITY).alias("user_activity_type_key"),
            F.col("created_time").alias("t"), F.col("vote_id").alias("user_activity_id"),
        )
    )


def user_activities_fact(
    posts: DataFrame, votes: DataFrame, users_dim: DataFrame, posts_dim: DataFrame
) -> DataFrame:
    """One row per clean post (its owner posting it) and per clean vote (its voter voting)."""
    acts = _with_user(activities(posts, votes), "actor", users_dim, "user_key", "user_demographic_key")
    acts = acts.join(posts_dim.select("post_id", "post_key"), "post_id")
    out = acts.select(
        "user_key", "post_key", "user_demographic_key", "user_activity_type_key",
        date_key("t").alias("activity_date_key"), time_key("t").alias("activity_time_key"),
        "user_activity_id",
    )
    return _conform(out, "user_activities_fact")


def activity_month_key(date_key_col: Column) -> Column:
    """yyyyMM month key of a yyyyMMdd date key; the unknown date maps to the unknown month."""
    return F.when(date_key_col == UNKNOWN_KEY, F.lit(UNKNOWN_KEY)).otherwise((date_key_col / 100).cast("int"))


def in_months(df: DataFrame, month: str) -> DataFrame:
    """``df`` with each month's rows in as few tasks as their size asks for, so that a month is written to few files."""
    return df.hint("rebalance", month)


def monthly_activities_fact(activities: DataFrame) -> DataFrame:
    """Activities per user, month and type; the band is the latest activity's.

    Partial aggregation keeps the unknown user, who holds most votes, cheap.
    """
    latest = F.struct("activity_date_key", "activity_time_key", "user_activity_id")
    out = activities.groupBy(
        "user_key", activity_month_key(F.col("activity_date_key")).alias("month_key"), "user_activity_type_key"
    ).agg(
        F.count("*").alias("total_count"),
        F.max_by("user_demographic_key", latest).alias("user_demographic_key"),
    )
    return _conform(out, "monthly_activities_fact")


MILESTONES = (
    "created", "first_activity", "latest_activity", "first_answer", "accepted_answer", "community_owned", "closed",
)


def question_post_life_cycle_fact(
    layer: dict[str, DataFrame], users_dim: DataFrame, posts_dim: DataFrame
) -> DataFrame:
    """One row per published question: seven milestones as date and time keys, seven lags, measures.

    First activity is the earliest answer, comment or non-initial history event on the
    question; latest activity also counts the post's own last activity time.  Acceptance
    is the latest accept-answer history event, or else the earliest accepted answer's
    time.  Lags are whole minutes, rounded toward zero.  All child events go through one
    partially aggregated shuffle keyed by question.
    """
    ans = layer["posts_answers"].select(
        "post_id", F.col("answered_time").alias("t"), F.lit("answer").alias("kind"),
        (F.col("is_accepted_answer") == "YES").alias("yes"),
    )
    com = layer["comments"].select("post_id", F.col("created_time").alias("t"), F.lit("comment").alias("kind"), F.lit(False).alias("yes"))
    hist = layer["post_histories"].where(~F.col("post_history_type_id").isin(1, 2, 3)).select(
        "post_id", F.col("created_time").alias("t"),
        F.when(F.col("post_history_type_id").isin(33, 34), "accept").otherwise("history").alias("kind"),
        F.lit(False).alias("yes"),
    )
    ev = ans.unionByName(com).unionByName(hist).where(F.col("post_id").isNotNull())
    k = F.col("kind")
    agg = ev.groupBy("post_id").agg(
        F.min("t").alias("first_activity_time"),
        F.max("t").alias("last_event_time"),
        F.min(F.when(k == "answer", F.col("t"))).alias("first_answer_time"),
        F.max(F.when(k == "accept", F.col("t"))).alias("accept_event_time"),
        F.min(F.when((k == "answer") & F.col("yes"), F.col("t"))).alias("first_yes_answer_time"),
        F.max(F.when((k == "answer") & F.col("yes"), F.lit(1))).alias("has_yes"),
    )
    q = layer["posts"].where(F.col("post_type_id") == 1)
    j = q.join(agg, "post_id", "left")
    j = j.withColumns(
        {
            "latest_activity_time": F.greatest("last_event_time", "last_activity_time"),
            "accepted_answer_time": F.when(
                F.col("has_yes") == 1, F.coalesce("accept_event_time", "first_yes_answer_time")
            ),
            "community_owned_time_": F.col("community_owned_time"),
            "closed_time_": F.col("closed_time"),
        }
    )
    times = {
        "created": "created_time", "first_activity": "first_activity_time",
        "latest_activity": "latest_activity_time", "first_answer": "first_answer_time",
        "accepted_answer": "accepted_answer_time", "community_owned": "community_owned_time_",
        "closed": "closed_time_",
    }
    j = _with_user(j, "owner_user_id", users_dim, "owner_user_key", "owner_user_demographic_key")
    j = j.join(posts_dim.select("post_id", F.col("post_key").alias("question_post_key")), "post_id")
    cols = {}
    for m, c in times.items():
        unknown = UNKNOWN_KEY if m == "created" else None
        cols[f"{m}_date_key"] = date_key(c, unknown)
        cols[f"{m}_time_key"] = time_key(c, unknown)
    lags = {
        "created_to_first_activity_time_lag": ("created_time", "first_activity_time"),
        "created_to_first_answer_time_lag": ("created_time", "first_answer_time"),
        "first_activity_to_latest_activity_time_lag": ("first_activity_time", "latest_activity_time"),
        "first_answer_to_accepted_answer_time_lag": ("first_answer_time", "accepted_answer_time"),
        "created_to_accepted_answer_time_lag": ("created_time", "accepted_answer_time"),
        "created_to_community_owned_time_lag": ("created_time", "community_owned_time_"),
        "created_to_closed_time_lag": ("created_time", "closed_time_"),
    }
    for name, (a, b) in lags.items():
        cols[name] = minutes_between(a, b)
    j = j.withColumns(cols).withColumn("question_post_id", F.col("post_id"))
    return _conform(j, "question_post_life_cycle_fact")


# ---------------------------------------------------------------------------- whole warehouse


def build_warehouse(layer: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All 12 warehouse tables as plans over a published clean layer, dimensions first."""
    spark = layer["users"].sparkSession
    out: dict[str, DataFrame] = {}
    out["date_dim"] = date_dim(layer)
    out["month_dim"] = month_dim(out["date_dim"])
    out["time_dim"] = time_dim(spark)
    out["user_demographic_dim"] = user_demographic_dim(spark)
    out["user_dim"] = user_dim(layer["users"])
    out["post_dim"] = post_dim(layer["posts"], layer["post_types"])
    out["tag_dim"] = tag_dim(layer["tags"])
    out["question_post_tag_bridge"] = question_post_tag_bridge(layer["posts_tags"], out["post_dim"], out["tag_dim"])
    out["user_activity_type_dim"] = user_activity_type_dim(spark)
    out["user_activities_fact"] = user_activities_fact(layer["posts"], layer["votes"], out["user_dim"], out["post_dim"])
    out["monthly_activities_fact"] = monthly_activities_fact(out["user_activities_fact"])
    out["question_post_life_cycle_fact"] = question_post_life_cycle_fact(layer, out["user_dim"], out["post_dim"])
    return out


# ---------------------------------------------------------------------------- jobs


def _layer(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return published_clean_layer(RawTables(spark, raw_dir))


def run_date_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return date_dim(_layer(spark, raw_dir))


def run_month_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return month_dim(date_dim(_layer(spark, raw_dir)))


def run_user_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return user_dim(_layer(spark, raw_dir)["users"])


def run_post_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    layer = _layer(spark, raw_dir)
    return post_dim(layer["posts"], layer["post_types"])


def run_tag_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tag_dim(_layer(spark, raw_dir)["tags"])


def run_question_post_tag_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    layer = _layer(spark, raw_dir)
    return question_post_tag_bridge(
        layer["posts_tags"], post_dim(layer["posts"], layer["post_types"]), tag_dim(layer["tags"])
    )


def run_user_activities_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the fact partitioned by activity month to a fresh work folder and return the table."""
    layer = _layer(spark, raw_dir)
    fact = user_activities_fact(
        layer["posts"], layer["votes"], user_dim(layer["users"]), post_dim(layer["posts"], layer["post_types"])
    )
    path = new_work_path(spark, "user-activities-fact")
    by_month = fact.withColumn("activity_month_key", activity_month_key(F.col("activity_date_key")))
    in_months(by_month, "activity_month_key").write.partitionBy("activity_month_key").parquet(path)
    return spark.read.schema(by_month.schema).parquet(path).select(*fact.columns)


def run_monthly_activities_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return monthly_activities_fact(run_user_activities_fact(spark, raw_dir))


def run_question_post_life_cycle_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    layer = _layer(spark, raw_dir)
    return question_post_life_cycle_fact(
        layer, user_dim(layer["users"]), post_dim(layer["posts"], layer["post_types"])
    )


# ---------------------------------------------------------------------------- reference SQL
# Statements over the raw tables (DuckDB dialect) for the dimensions whose keys do not
# depend on partitioning.


def _date_dim_sql() -> str:
    from sparkmart.plans.loads import published_times_sql

    return f"""{published_times_sql()},
days AS (
  SELECT CAST(d AS DATE) AS d FROM (
    SELECT unnest(generate_series(min(CAST(t AS DATE)), max(CAST(t AS DATE)), INTERVAL 1 DAY)) AS d
    FROM layer_times
  )
)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_key, d AS the_date,
       day(d)::INTEGER AS day, month(d)::INTEGER AS month, year(d)::INTEGER AS year,
       'Q' || quarter(d) AS quarter, strftime(d, '%A') AS day_of_week, strftime(d, '%B') AS month_name,
       CASE WHEN isodow(d) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS is_weekend
FROM days
UNION ALL
SELECT {UNKNOWN_KEY}, DATE '{UNKNOWN_DATE}', -1, -1, -1, 'NA', 'Unknown', 'Unknown', 'Unknown'
"""


def _month_dim_sql() -> str:
    return f"""WITH dd AS ({_date_dim_sql()})
SELECT DISTINCT (year * 100 + month)::INTEGER AS month_key, printf('%04d-%02d', year, month) AS month_year,
       month, 'Q' || ((month + 2) // 3) AS quarter, year, month_name
FROM dd WHERE date_key <> {UNKNOWN_KEY}
UNION ALL
SELECT {UNKNOWN_KEY}, 'Unknown', -1, 'NA', -1, 'Unknown'
"""


TIME_DIM_SQL = f"""
SELECT (h * 100 + m)::INTEGER AS time_key, printf('%02d:%02d:00', h, m) AS the_time, h::INTEGER AS hour,
       m::INTEGER AS minute,
       CASE WHEN h >= 18 THEN 'Evening' WHEN h >= 12 THEN 'Afternoon' WHEN h >= 6 THEN 'Morning' ELSE 'Night' END
         AS time_of_day
FROM range(0, 24) a(h), range(0, 60) b(m)
UNION ALL
SELECT {UNKNOWN_KEY}, 'Unknown', -1, -1, 'Unknown'
"""


def _values_sql(rows, columns: str) -> str:
    def lit(v):
        return f"'{v}'" if isinstance(v, str) else str(v)

    body = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    names = [c.split()[0] for c in columns.split(",")]
    types = [c.split()[1] for c in columns.split(",")]
    sel = ", ".join(f"col{i}::{t} AS {n}" for i, (n, t) in enumerate(zip(names, types)))
    return f"SELECT {sel} FROM (VALUES {body})"


def _user_demographic_dim_sql() -> str:
    ages, reps = _band_labels(AGE_EDGES), _band_labels(REPUTATION_EDGES)
    rows = [(a * (len(REPUTATION_EDGES) + 2) + r + 1, ages[a], reps[r]) for a in range(len(ages)) for r in range(len(reps))]
    return _values_sql(rows, "user_demographic_key INTEGER, age_range VARCHAR, reputation_range VARCHAR")


DATE_DIM_SQL = _date_dim_sql()
MONTH_DIM_SQL = _month_dim_sql()
USER_DEMOGRAPHIC_DIM_SQL = _user_demographic_dim_sql()
USER_ACTIVITY_TYPE_DIM_SQL = _values_sql(
    ACTIVITY_TYPES, "user_activity_type_key INTEGER, name VARCHAR, description VARCHAR"
)

"""Warehouse invariants and band, calendar and lag rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import integrity
from sparkmart.plans import warehouse as W
from sparkmart.plans.loads import published_clean_layer
from sparkmart.plans.specs import WAREHOUSE_SPECS
from sparkmart.sources.raw import RawTables


@pytest.fixture(scope="module")
def built(spark, data_root):
    layer = published_clean_layer(RawTables(spark, f"{data_root}/sf0.001"))
    wh = W.build_warehouse(layer)
    return layer, {n: df.cache() for n, df in wh.items()}


def test_every_table_has_its_declared_columns(built):
    _, wh = built
    for name, df in wh.items():
        assert df.columns == WAREHOUSE_SPECS[name].columns, name


def test_keys_unique_and_references_resolve(built):
    _, wh = built
    for name in ("date_dim", "month_dim", "time_dim", "user_demographic_dim", "user_dim", "post_dim", "tag_dim",
                 "question_post_tag_bridge", "user_activity_type_dim", "monthly_activities_fact",
                 "question_post_life_cycle_fact"):
        assert integrity.check_primary_key(wh[name], WAREHOUSE_SPECS[name]).count() == 0, name
    assert integrity.check_foreign_keys(wh, WAREHOUSE_SPECS).count() == 0


def test_activities_point_at_their_user_post_type_and_day(built):
    layer, wh = built
    users = {row.user_key: row.user_id for row in wh["user_dim"].collect()}
    posts = {row.post_key: row.post_id for row in wh["post_dim"].collect()}
    known, unknown = set(users.values()), users[W.UNKNOWN_KEY]
    actor = lambda user_id: user_id if user_id is not None and user_id in known else unknown
    day = lambda t: int(t.strftime("%Y%m%d"))
    expected = [(actor(p.owner_user_id), p.post_id, W.POST_TYPE_ACTIVITY[p.post_type_id], day(p.created_time), p.post_id) for p in layer["posts"].collect()]
    expected += [(actor(v.user_id), v.post_id, W.VOTE_TYPE_ACTIVITY[v.vote_type_id], day(v.created_time), v.vote_id) for v in layer["votes"].collect()]
    found = [
        (users[a.user_key], posts[a.post_key], a.user_activity_type_key, a.activity_date_key, a.user_activity_id) for a in wh["user_activities_fact"].collect()
    ]
    assert Counter(found) == Counter(expected)


def test_each_month_is_written_to_one_file_while_small(spark, data_root):
    fact = W.run_user_activities_fact(spark, f"{data_root}/sf0.001")
    months = fact.select(W.activity_month_key(F.col("activity_date_key"))).distinct().count()
    assert len(fact.inputFiles()) == months


def test_fact_row_counts(built):
    layer, wh = built
    acts = wh["user_activities_fact"].count()
    assert acts == layer["posts"].count() + layer["votes"].count()
    assert wh["monthly_activities_fact"].agg(F.sum("total_count")).first()[0] == acts
    questions = layer["posts"].where("post_type_id = 1").count()
    assert wh["question_post_life_cycle_fact"].count() == questions


def test_calendar_has_no_gap_and_one_unknown(built):
    _, wh = built
    d = wh["date_dim"].where("date_key > 0").select("the_date").orderBy("the_date").collect()
    days = [r[0] for r in d]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert wh["date_dim"].where("date_key < 0").count() == 1
    assert wh["time_dim"].where("time_key >= 0").count() == 1440


def test_demographic_bands(spark):
    dim = W.user_demographic_dim(spark)
    assert dim.count() == 8 * 6
    rows = spark.createDataFrame([(17, 5), (18, 5), (None, 5)], "age int, reputation int")
    keys = [r[0] for r in rows.select(W.demographic_key(F.col("age"), F.col("reputation"))).collect()]
    labels = {r[0]: r[1] for r in dim.select("user_demographic_key", "age_range").collect()}
    assert [labels[k] for k in keys] == ["Under 18", "18-24", "Unknown"]


def test_month_boundary_activities_land_in_two_months(spark):
    # Two made-up activities, one minute apart across a month end.
    acts = spark.createDataFrame(
        [
            (1, 1, 1, 3, 20140131, 2359, 10),
            (1, 1, 1, 3, 20140201, 0, 11),
        ],
        WAREHOUSE_SPECS["user_activities_fact"].schema,
    )
    out = W.monthly_activities_fact(acts).select("month_key", "total_count").orderBy("month_key").collect()
    assert [tuple(r) for r in out] == [(201401, 1), (201402, 1)]


def test_life_cycle_lags_and_missing_answers(spark):
    # Made-up questions: one answered after 119 seconds, one never answered.
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    posts = spark.createDataFrame(
        [(1, 1, None, t0, t0, None, None, 5, 1, 1, 0, 0), (2, 1, None, t0, t0, None, None, 0, 0, 0, 0, 0)],
        "post_id long, post_type_id int, owner_user_id long, created_time timestamp, last_activity_time timestamp, "
        "community_owned_time timestamp, closed_time timestamp, score int, view_count int, answer_count int, "
        "comment_count int, favorite_count int",
    )
    answers = spark.createDataFrame([(1, 10, "NO", t0 + dt.timedelta(seconds=119))],
                                    "post_id long, answer_post_id long, is_accepted_answer string, answered_time timestamp")
    comments = spark.createDataFrame([], "post_id long, created_time timestamp")
    hist = spark.createDataFrame([], "post_id long, post_history_type_id int, created_time timestamp")
    users = spark.createDataFrame([(-1, -2, None, "Unknown", None, 1, -1, -1)], WAREHOUSE_SPECS["user_dim"].schema)
    pdim = spark.createDataFrame([(1, 1, "Question", None, None, 20200101, 0), (2, 2, "Question", None, None, 20200101, 0)],
                                 WAREHOUSE_SPECS["post_dim"].schema)
    layer = {"posts": posts, "posts_answers": answers, "comments": comments, "post_histories": hist}
    out = {r["question_post_id"]: r for r in W.question_post_life_cycle_fact(layer, users, pdim).collect()}
    assert out[1]["created_to_first_answer_time_lag"] == 1
    assert out[2]["first_answer_date_key"] is None and out[2]["created_to_first_answer_time_lag"] is None
    assert out[1]["owner_user_key"] == -1 and out[1]["owner_user_demographic_key"] == 1


def test_acceptance_time_prefers_accept_events(spark):
    # Made-up question 1 with an accepted answer and an accept event in its history;
    # question 2 with an accepted answer but no event; question 3 with no accepted answer.
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    def later(s):
        return t0 + dt.timedelta(seconds=s)

    posts = spark.createDataFrame(
        [(q, 1, None, t0, t0, None, None, 0, 0, 0, 0, 0) for q in (1, 2, 3)],
        "post_id long, post_type_id int, owner_user_id long, created_time timestamp, last_activity_time timestamp, "
        "community_owned_time timestamp, closed_time timestamp, score int, view_count int, answer_count int, "
        "comment_count int, favorite_count int",
    )
    answers = spark.createDataFrame(
        [(1, 10, "YES", later(600)), (2, 20, "NO", later(60)), (2, 21, "YES", later(1200)), (3, 30, "NO", later(60))],
        "post_id long, answer_post_id long, is_accepted_answer string, answered_time timestamp",
    )
    comments = spark.createDataFrame([(3, later(30))], "post_id long, created_time timestamp")
    hist = spark.createDataFrame(
        [(1, 2, later(0)), (1, 33, later(3000)), (3, 5, later(6000))],
        "post_id long, post_history_type_id int, created_time timestamp",
    )
    users = spark.createDataFrame([(-1, -2, None, "Unknown", None, 1, -1, -1)], WAREHOUSE_SPECS["user_dim"].schema)
    pdim = spark.createDataFrame([(q, q, "Question", None, None, 20200101, 0) for q in (1, 2, 3)], WAREHOUSE_SPECS["post_dim"].schema)
    layer = {"posts": posts, "posts_answers": answers, "comments": comments, "post_histories": hist}
    out = {r["question_post_id"]: r for r in W.question_post_life_cycle_fact(layer, users, pdim).collect()}
    assert out[1]["created_to_accepted_answer_time_lag"] == 50
    assert out[2]["created_to_accepted_answer_time_lag"] == 20
    assert out[3]["accepted_answer_date_key"] is None
    # Comments and non-initial history count as activity; the initial body does not.
    assert out[3]["created_to_first_activity_time_lag"] == 0
    assert out[3]["first_activity_to_latest_activity_time_lag"] == 99

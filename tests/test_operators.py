"""Relational and integrity operators on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import integrity, relational
from sparkmart.operators.relational import (
    dedup_by_id,
    dedup_by_id_in_place,
    flag_referenced,
    keep_valid_edges,
    keep_with_parent,
    keep_with_parent_in_place,
    latest_per_key,
    rename_columns,
    surrogate_key,
)
from sparkmart.spec import AS_OF, ForeignKey, TableSpec, schema_of


def test_rename_swaps_in_one_projection(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = rename_columns(df, {"a": "b", "b": "a", "zz": "q"})
    assert out.columns == ["b", "a", "c"]
    assert tuple(out.first()) == (1, 2, 3)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_keys_do_not_depend_on_partitioning(spark, parts):
    df = spark.createDataFrame([(i * 7 % 23,) for i in range(23)], "k int").repartition(parts)
    rows = surrogate_key(df, ["k"], "key").orderBy("k").collect()
    assert [r["key"] for r in rows] == list(range(1, 24))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def test_surrogate_key_of_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert surrogate_key(df, ["k"], "key").count() == 0


def test_latest_per_key_prefers_time_then_higher_id_and_null_times_last(spark):
    rows = [
        (1, 10, "2020-01-01 00:00:00", "old"),
        (1, 11, "2020-01-02 00:00:00", "new"),
        (2, 20, "2020-01-01 00:00:00", "low id"),
        (2, 21, "2020-01-01 00:00:00", "high id"),
        (3, 30, None, "no time"),
        (3, 31, "2019-01-01 00:00:00", "timed"),
        (None, 40, "2020-01-01 00:00:00", "null key"),
        (1, 11, "2020-01-02 00:00:00", "new"),
    ]
    df = spark.createDataFrame(rows, "k int, id int, t string, v string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {1: "new", 2: "high id", 3: "timed", None: "null key"}


def test_flag_referenced_never_duplicates(spark):
    answers = spark.createDataFrame([(1,), (2,)], "answer_post_id long")
    # Answer 1 is named twice, by posts that are not its parent.
    refs = spark.createDataFrame([(1,), (1,), (None,)], "AcceptedAnswerId long")
    out = flag_referenced(answers, "answer_post_id", refs, "AcceptedAnswerId", "hit").orderBy("answer_post_id").collect()
    assert [(r[0], r[1]) for r in out] == [(1, True), (2, False)]


def test_keep_valid_edges_keeps_self_links_and_repeats(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "post_id long")
    edges = spark.createDataFrame([(1, 2), (1, 1), (1, 3), (None, 2), (1, 2)], "s long, d long")
    out = sorted(tuple(r) for r in keep_valid_edges(edges, "s", "d", nodes, "post_id").collect())
    assert out == [(1, 1), (1, 2), (1, 2)]


SPEC = TableSpec(
    "child",
    schema_of("id long, parent_id long, name string, score int, created timestamp"),
    primary_key=("id",),
    required=("name",),
    lengths={"name": 3},
    foreign_keys=(ForeignKey("parent_id", "parent", "pid", "cascade", "cascade"),),
    defaults={"score": 0, "created": AS_OF},
)
PARENT = TableSpec("parent", schema_of("pid long"), primary_key=("pid",))


def _child(spark):
    # Made-up rows: a duplicate key, a NULL name, an over-long name (a combining accent
    # counts as one code point), an orphan, and a NULL reference.
    rows = [
        (1, 10, "ab", 1, None),
        (1, 10, "ab", 1, None),
        (2, 10, None, 1, None),
        (3, 10, "abcd", 1, None),
        (4, 99, "ok", 1, None),
        (5, None, "éx", 1, None),
        (None, 10, "n", 1, None),
    ]
    return spark.createDataFrame(rows, SPEC.schema)


def test_checks_find_each_violation(spark):
    child = _child(spark)
    parent = spark.createDataFrame([(10,)], "pid long")
    pk = {(r["key_value"], r["occurrences"]) for r in integrity.check_primary_key(child, SPEC).collect()}
    assert pk == {("1", 2)}
    nn = {(r["column_name"], r["null_count"]) for r in integrity.check_not_null(child, SPEC).collect()}
    assert nn == {("id", 1), ("name", 1)}
    dom = [tuple(r) for r in integrity.check_domains(child, SPEC).collect()]
    assert dom == [("child", "name", 3, 1, 4)]
    fk = [tuple(r) for r in integrity.check_foreign_keys({"child": child, "parent": parent}, {"child": SPEC, "parent": PARENT}).collect()]
    assert fk == [("child", "parent_id", "parent", 1)]


def test_flag_violations_reports_first_rule(spark):
    child = _child(spark)
    parent = spark.createDataFrame([(10,)], "pid long")
    rules = {}
    for r in integrity.flag_violations(child, SPEC, {"parent": parent}).collect():
        rules.setdefault(r["id"], set()).add(r["__rule"])
    assert rules == {1: {"primary_key"}, 2: {"not_null"}, 3: {"domain"}, 4: {"foreign_key"}, 5: {None}, None: {"not_null"}}


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_rows_checked_in_place_are_those_of_a_shuffle(spark, monkeypatch, most):
    monkeypatch.setattr(relational, "BROADCAST_KEYS", most)
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    child, parent = _child(spark), spark.createDataFrame([(10,), (10,), (None,)], "pid long")
    assert rows(keep_with_parent_in_place(child, "parent_id", parent, "pid")) == rows(keep_with_parent(child, "parent_id", parent, "pid"))
    twice = child.union(child)
    assert rows(dedup_by_id_in_place(twice, "id")) == rows(dedup_by_id(twice, "id"))
    parent = parent.where("pid is not null").distinct()
    for df in (child, twice):
        assert rows(integrity.flag_violations_in_place(df, SPEC, {"parent": parent})) == rows(integrity.flag_violations(df, SPEC, {"parent": parent}))


def test_keys_that_refer_to_a_parent_are_checked_in_place(spark):
    spec = TableSpec("links", schema_of("a long, b long, name string"), primary_key=("a", "b"), lengths={"name": 3},
                     foreign_keys=(ForeignKey("a", "parent", "pid", "cascade", "cascade"),))
    links = [(10, 1, "x"), (10, 2, "long"), (10, 2, "x"), (11, 1, "x"), (10, 3, "long"), (10, None, "x"), (None, None, "x"), (None, None, None), (10, 4, None)]
    parent = spark.createDataFrame([(10,)], "pid long")
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    for some in (links, []):
        df = spark.createDataFrame(some, "a long, b long, name string")
        assert rows(integrity.flag_violations_in_place(df, spec, {"parent": parent})) == rows(integrity.flag_violations(df, spec, {"parent": parent}))


def test_apply_defaults_fills_only_absent_columns(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, None)], "id long, parent_id long")
    as_of = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
    out = integrity.apply_defaults(df, SPEC, as_of).first()
    assert out["score"] == 0 and out["parent_id"] is None
    assert out["created"].replace(tzinfo=None) == dt.datetime(2015, 1, 1)


USERS = TableSpec("users", schema_of("user_id long"), primary_key=("user_id",))
SPECS = {
    "users": USERS,
    "posts": TableSpec("posts", schema_of("post_id long, owner_user_id long"), primary_key=("post_id",),
                       foreign_keys=(ForeignKey("owner_user_id", "users", "user_id", "block", "block"),)),
    "votes": TableSpec("votes", schema_of("vote_id long, user_id long"), primary_key=("vote_id",),
                       foreign_keys=(ForeignKey("user_id", "users", "user_id", "cascade", "cascade"),)),
    "comments": TableSpec("comments", schema_of("comment_id long, user_id long"), primary_key=("comment_id",),
                          foreign_keys=(ForeignKey("user_id", "users", "user_id", "set_null", "cascade"),)),
}


def _tables(spark):
    return {
        "users": spark.createDataFrame([(1,), (2,), (3,)], "user_id long"),
        "posts": spark.createDataFrame([(100, 2)], "post_id long, owner_user_id long"),
        "votes": spark.createDataFrame([(7, 1), (8, 2), (9, 3)], "vote_id long, user_id long"),
        "comments": spark.createDataFrame([(50, 1), (51, 3)], "comment_id long, user_id long"),
    }


def test_delete_cascades_nulls_and_blocks(spark):
    tables = _tables(spark)
    keys = spark.createDataFrame([(1,), (2,)], "user_id long")
    changed, blocked, effects = integrity.propagate_deletes(tables, SPECS, "users", keys)
    assert sorted(r[0] for r in changed["users"].collect()) == [2, 3]
    assert [r[0] for r in blocked.collect()] == [2]
    assert sorted(tuple(r) for r in changed["votes"].collect()) == [(8, 2), (9, 3)]
    assert sorted(tuple(r) for r in changed["comments"].collect()) == [(50, None), (51, 3)]
    assert effects["votes"]["deleted"].count() == 1 and effects["comments"]["nulled"].count() == 1


def test_deletes_and_key_updates_shuffle_no_referencing_rows(spark, large_tables):
    users = spark.createDataFrame([(1,)], "user_id long")
    changed, _, _ = integrity.propagate_deletes(_tables(spark), SPECS, "users", users)
    mapping = spark.createDataFrame([(1, 1001)], "old long, new long")
    rekeyed, _ = integrity.propagate_key_updates(_tables(spark), SPECS, "users", mapping)
    for df in (changed["comments"], rekeyed["comments"]):
        assert "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()


def test_key_update_cascades_unless_blocked(spark):
    tables = _tables(spark)
    mapping = spark.createDataFrame([(1, 1001), (2, 1002)], "old long, new long")
    changed, final = integrity.propagate_key_updates(tables, SPECS, "users", mapping)
    assert sorted(r[0] for r in changed["users"].collect()) == [2, 3, 1001]
    assert sorted(tuple(r) for r in changed["votes"].collect()) == [(7, 1001), (8, 2), (9, 3)]
    assert sorted(tuple(r) for r in final.collect()) == [(1, 1001, False), (2, 2, True)]


def test_key_update_touches_rekeyed_rows(spark):
    import datetime as dt

    specs = {"posts": TableSpec("posts", schema_of("post_id long, last_activity_time timestamp"), primary_key=("post_id",))}
    old_t = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
    tables = {"posts": spark.createDataFrame([(1, old_t), (2, old_t)], specs["posts"].schema)}
    mapping = spark.createDataFrame([(1, 11)], "old long, new long")
    as_of = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
    changed, _ = integrity.propagate_key_updates(tables, specs, "posts", mapping, touched="last_activity_time", as_of=as_of)
    got = {r[0]: r[1].year for r in changed["posts"].collect()}
    assert got == {11: 2015, 2: 2010}


def test_explode_list_drops_null_and_empty(spark):
    from sparkmart.operators.relational import explode_list

    df = spark.createDataFrame([(1, ["a", "b"]), (2, None), (3, [])], "k int, xs array<string>")
    assert sorted(tuple(r) for r in explode_list(df, "xs", "x").collect()) == [(1, "a"), (1, "b")]

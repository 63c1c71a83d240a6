"""Incremental loads, overlapping writers, and states over time, against plain replays of small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkmart.plans import history
from sparkmart.plans.increments import ActivityTotals, activity_bands, persistent_keys, refresh_activities
from sparkmart.plans.loads import published_clean_layer
from sparkmart.plans.maintenance import MonthlyActivityCounts
from sparkmart.sources.raw import RawTables
from sparkmart.sources.store import CommitConflict, VersionedStore, new_run_id
from tests.oracle import assert_matches_sql

DAY = dt.datetime(2012, 5, 1)


@pytest.mark.parametrize("job,sql", [
    (history.run_activity_demographics_cube, history.ACTIVITY_DEMOGRAPHICS_CUBE_SQL), (history.run_raw_code_usage, history.RAW_CODE_USAGE_SQL),
])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def test_tag_periods_equal_a_replay(spark):
    rng = random.Random(4)
    names = ["a", "b", "c++", "unknown"]
    rows = []
    for i in range(400):
        tags = "".join(f"<{rng.choice(names)}>" for _ in range(rng.randrange(4)))
        when = rng.choice([None, *(DAY + dt.timedelta(hours=h, milliseconds=7) for h in range(20))])
        rows.append((i, rng.choice([3, 6, 6, 9]), rng.choice([None, 1, 2, 3]), when, rng.choice([tags, tags, None])))
    history_rows = spark.createDataFrame([*rows, rows[7]], "Id long, PostHistoryTypeId int, PostId long, CreationDate timestamp_ntz, Text string")
    vocabulary = {"a": 1, "b": 2, "c++": 3}
    tags = spark.createDataFrame([(i, t) for t, i in vocabulary.items()], "Id long, TagName string")
    expected, revisions = set(), defaultdict(list)
    for i, kind, post, when, text in rows:
        if kind in (3, 6):
            revisions[post].append((when or dt.datetime.min, i, {vocabulary[t] for t in vocabulary if f"<{t}>" in (text or "")}))
    time = lambda w: None if w in (None, dt.datetime.min) else w.replace(microsecond=0)
    for post, replay in revisions.items():
        replay.sort()
        for tag in vocabulary.values():
            start = None
            for when, i, carried in [*replay, (None, None, set())]:
                if tag in carried and start is None:
                    start = (i, when)
                elif tag not in carried and start is not None:
                    expected.add((post, tag, start[0], time(start[1]), time(when), i is None))
                    start = None
    got = [tuple(r) for r in history.post_tag_periods(history_rows, tags).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_question_states_equal_a_count_per_month(spark):
    rng = random.Random(9)
    key = lambda m: None if m is None else (2011 + m // 12) * 10000 + (m % 12 + 1) * 100 + 15
    rows = [tuple(rng.choice([None, *range(k, 30)]) for k in (5, 0, 2, 0)) for _ in range(120)] + [(40, None, None, None)]
    frame = spark.createDataFrame(
        [(-1 if c is None else key(c), *map(key, others)) for c, *others in rows],
        "created_date_key int, first_answer_date_key int, accepted_answer_date_key int, closed_date_key int",
    )
    expected = {}
    for month in range(min(r[0] for r in rows if r[0] is not None), 41):
        states = Counter()
        for created, answered, accepted, closed in rows:
            if created is not None and created <= month:
                past = lambda m: m is not None and m <= month
                states["closed" if past(closed) else "accepted" if past(accepted) else "answered" if past(answered) else "unanswered"] += 1
        expected[f"{2011 + month // 12}-{month % 12 + 1:02d}"] = tuple(states[s] for s in ("unanswered", "answered", "accepted", "closed"))
    assert {r.month: tuple(r)[1:] for r in history.question_states_by_month(frame).collect()} == expected
    assert history.question_states_by_month(frame.limit(0)).count() == 0


def test_commit_notices_other_writers(spark, scratch):
    store = VersionedStore(spark, scratch)
    seen = store.version()
    for name in ("t", "other"):
        run = new_run_id()
        store.write(name, spark.range(3), run)
        store.commit(run, [name], seen=seen)
    late = new_run_id()
    store.write("t", spark.range(9), late)
    with pytest.raises(CommitConflict):
        store.commit(late, ["t"], seen=seen)
    assert store.read("t").count() == 3 and store.version() == 2


def _while_at_work(monkeypatch, store_class, other):
    """Let ``other`` run once just before the next commit, as a faster writer would."""
    commit, waiting = store_class.commit, [other]

    def slow(self, *args, **options):
        if waiting:
            waiting.pop()()
        return commit(self, *args, **options)

    monkeypatch.setattr(store_class, "commit", slow)


def test_overlapping_monthly_batches_both_count(spark, scratch, monkeypatch):
    acts = spark.createDataFrame([(1, "Answer", DAY), (1, "Answer", DAY)], "user_id long, activity_type string, activity_time timestamp")
    counts = MonthlyActivityCounts(spark, scratch)
    _while_at_work(monkeypatch, VersionedStore, lambda: MonthlyActivityCounts(spark, scratch).apply("second", acts))
    assert counts.apply("first", acts)
    assert [r.activities for r in counts.current().collect()] == [4]
    assert not counts.apply("second", acts)


def test_overlapping_totals_count_each_batch_once(spark, scratch):
    acts = lambda *rows: spark.createDataFrame(rows, "user_id long, activity_time timestamp")
    totals = ActivityTotals(spark, scratch)
    first, again = (totals.start("a", acts((1, DAY), (None, None))) for _ in range(2))
    other = totals.start("b", acts((1, None), (1, DAY - dt.timedelta(1))))
    totals.start("stopped", acts((5, DAY)))
    assert totals.current().count() == 0
    assert [other.finish(), again.finish(), first.finish()] == [True, True, False]
    assert {tuple(r) for r in totals.current().collect()} == {(1, 3, DAY - dt.timedelta(1), DAY), (None, 1, None, None)}


def test_keys_stay_over_loads_partitions_and_absence(spark, scratch):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")
    keys = lambda members: {r.natural_id: r.key for r in persistent_keys(spark, scratch, "user", members).collect()}
    first = keys(ids(5, 3, 9, None, 3))
    assert sorted(first) == [3, 5, 9] and min(first.values()) > 0
    second = keys(ids(1, 9, 7).repartition(5))
    third = keys(ids(7, 1, 3, 5, 9).repartition(2))
    assert second[9] == first[9] and third == first | second and len(set(third.values())) == 5


def test_refresh_keeps_demographics_and_doubles_nothing(spark, data_root, scratch, monkeypatch):
    raw = published_clean_layer(RawTables(spark, f"{data_root}/odd"))
    layer = {name: raw[name].cache() for name in ("users", "posts", "post_types", "votes")}
    poor = layer | {"users": layer["users"].withColumn("reputation", F.lit(5))}
    early = refresh_activities(spark, scratch, poor, before=20120101)
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(VersionedStore, "commit", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        refresh_activities(spark, scratch, layer)
    late = refresh_activities(spark, scratch, layer)
    assert refresh_activities(spark, scratch, layer) == 0
    rows = activity_bands(spark, scratch).collect()
    assert len(rows) == early + late == layer["posts"].count() + layer["votes"].where("vote_type_id in (2, 3, 5, 8)").count()
    people = {r.user_id: sum(r.reputation >= e for e in (10, 100, 1000, 10000)) for r in layer["users"].collect()}
    times = {("Q" if r.post_type_id == 1 else "A", r.post_id): (r.created_time, r.owner_user_id) for r in layer["posts"].collect()}
    for row in rows:
        if row.activity_type in ("Question", "Answer"):
            when, owner = times[row.activity_type[0], row.activity_id]
            user = owner if owner in people else None
            before = when is not None and when < dt.datetime(2012, 1, 1)
            band = None if user is None else 0 if before else people[user]
            assert (row.user_id, row.reputation_band, row.current_reputation_band) == (user, band, people.get(user))

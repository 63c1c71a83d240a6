"""Streams processed in two deliveries with a restart equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparkmart.plans import clean
from sparkmart.plans.analytics import raw_activities
from sparkmart.sources.raw import RawTables
from sparkmart.streaming import jobs


def _deliver(df, folder, wave, files=4):
    # The table is cut into files by a hash of its id; the two waves arrive separately.
    slot = F.pmod(F.xxhash64("Id"), F.lit(files))
    for i in range(files):
        if (i < files // 2) == (wave == 0):
            df.where(slot == i).coalesce(1).write.parquet(os.path.join(folder, f"part-{wave}-{i}"))


def _two_waves(spark, raw_tables, start, tmp):
    folders = {t: os.path.join(tmp, f"src-{t}") for t in raw_tables}
    for wave in (0, 1):
        for t, df in raw_tables.items():
            _deliver(df, folders[t], wave)
        start({t: f"{f}/*" for t, f in folders.items()}).awaitTermination()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_dedup_votes_keeps_each_vote_once(spark, sf_small, tmp_path):
    votes = RawTables(spark, sf_small)["votes"]
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _two_waves(spark, {"votes": votes}, lambda s: jobs.dedup_votes(jobs.read_raw_stream(spark, s["votes"], "votes"), target, ckpt), str(tmp_path))
    assert _rows(spark.read.parquet(target)) == _rows(votes.distinct())


def test_current_post_tags_equal_batch(spark, sf_small, tmp_path):
    raw = RawTables(spark, sf_small)
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _two_waves(
        spark, {"posthistory": raw["posthistory"]},
        lambda s: jobs.current_post_tags_stream(jobs.read_raw_stream(spark, s["posthistory"], "posthistory"), raw["tags"], root, ckpt),
        str(tmp_path),
    )
    got = jobs.read_merged(spark, root, "posts_tags")
    assert _rows(got) == _rows(clean.clean_posts_tags(raw["posthistory"], raw["tags"]))


def test_user_activities_and_monthly_counts_equal_batch(spark, sf_small, tmp_path):
    raw = RawTables(spark, sf_small)
    target, ckpt = str(tmp_path / "acts"), str(tmp_path / "ckpt")
    _two_waves(
        spark, {"posts": raw["posts"], "votes": raw["votes"]},
        lambda s: jobs.user_activities_stream(
            jobs.read_raw_stream(spark, s["posts"], "posts"), jobs.read_raw_stream(spark, s["votes"], "votes"), target, ckpt),
        str(tmp_path),
    )
    batch = raw_activities(raw)
    assert _rows(spark.read.parquet(target)) == _rows(batch)
    root, ckpt2 = str(tmp_path / "counts"), str(tmp_path / "ckpt2")
    jobs.monthly_activity_counts_stream(jobs.read_stream(spark, target, jobs.ACTIVITY_SCHEMA, 64), root, ckpt2).awaitTermination()
    got = jobs.read_merged(spark, root, "monthly_activity_counts")
    from sparkmart.plans.maintenance import MonthlyActivityCounts

    assert _rows(got) == _rows(MonthlyActivityCounts.count(batch))


def test_daily_votes_and_first_answers_equal_batch(spark, sf_small, tmp_path):
    raw = RawTables(spark, sf_small)
    root, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    _two_waves(spark, {"votes": raw["votes"]},
               lambda s: jobs.daily_votes_by_type_stream(jobs.read_raw_stream(spark, s["votes"], "votes"), root, ckpt), str(tmp_path / "v"))
    want = raw["votes"].distinct().where("CreationDate IS NOT NULL").groupBy("CreationDate", "VoteTypeId").count()
    assert _rows(jobs.read_merged(spark, root, "daily_votes_by_type")) == _rows(want)

    root2, ckpt2 = str(tmp_path / "first"), str(tmp_path / "ckpt2")
    _two_waves(spark, {"posts": raw["posts"]},
               lambda s: jobs.question_first_answer_stream(jobs.read_raw_stream(spark, s["posts"], "posts"), root2, ckpt2), str(tmp_path / "p"))
    got = jobs.read_merged(spark, root2, "question_first_answer")
    from sparkmart.functions import naive_to_utc

    want2 = (
        raw["posts"].where("PostTypeId = 2 AND ParentId IS NOT NULL").groupBy("ParentId")
        .agg(F.count("*").alias("n"), F.min("CreaionDate").alias("t"))
        .select("ParentId", "n", naive_to_utc("t"))
    )
    assert _rows(got) == _rows(want2)


def test_clean_comments_stream_equals_batch(spark, sf_small, tmp_path):
    raw = RawTables(spark, sf_small)
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _two_waves(spark, {"comments": raw["comments"]},
               lambda s: jobs.clean_comments_stream(jobs.read_raw_stream(spark, s["comments"], "comments"), raw["posts"], target, ckpt),
               str(tmp_path))
    assert _rows(spark.read.parquet(target)) == _rows(clean.clean_comments(raw["comments"], raw["posts"]))


def test_an_upsert_reads_its_batch_once_and_writes_few_files(spark, tmp_path):
    posts = spark.range(1, 2001).selectExpr(
        "id AS Id", "2 AS PostTypeId", "id % 500 AS ParentId", "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS CreaionDate")
    posts.write.parquet(str(tmp_path / "in"))
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    stream = jobs.read_stream(spark, str(tmp_path / "in"), posts.schema, files_per_batch=1000).mapInArrow(counted, posts.schema)
    root = str(tmp_path / "out")
    jobs.question_first_answer_stream(stream, root, str(tmp_path / "ckpt")).awaitTermination()
    assert jobs.read_merged(spark, root, "question_first_answer").where("answers = 4").count() == 500
    assert reads.value == 2000
    assert len(list((tmp_path / "out").glob("question_first_answer/*/*/*.parquet"))) <= 64

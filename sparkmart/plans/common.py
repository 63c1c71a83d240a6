"""Frames shared by several analytic queries over the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.relational import dedup_by_id


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 1)


def answers(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 2)


def accepted_answers(posts: DataFrame) -> DataFrame:
    """Answers whose Id is the AcceptedAnswerId of their own parent (the post with Id = ParentId).

    The parent's type is not checked: whatever post an answer hangs under is its
    question.  Joined on the pair (answer id, parent id), which is unique per answer,
    so no key is hot however skewed answers per question are.
    """
    q = posts.where(F.col("AcceptedAnswerId").isNotNull()).select(
        F.col("Id").alias("__qid"), F.col("AcceptedAnswerId").alias("__aid")
    )
    a = answers(posts)
    return a.join(q, (a["Id"] == q["__aid"]) & (a["ParentId"] == q["__qid"]), "left_semi")


def question_accepted_flag(posts: DataFrame) -> DataFrame:
    """Questions with a boolean ``accepted``: their AcceptedAnswerId is a real answer to them."""
    acc = answers(posts).select(
        F.col("Id").alias("AcceptedAnswerId"), F.col("ParentId").alias("Id"), F.lit(True).alias("accepted")
    )
    return questions(posts).join(acc, ["Id", "AcceptedAnswerId"], "left").withColumn(
        "accepted", F.coalesce(F.col("accepted"), F.lit(False))
    )


def first_answer_times(posts: DataFrame) -> DataFrame:
    """Per parent id: earliest non-NULL answer CreaionDate (zone-less) and the answer count."""
    return (
        answers(posts)
        .where(F.col("ParentId").isNotNull())
        .groupBy(F.col("ParentId").alias("question_id"))
        .agg(F.min("CreaionDate").alias("first_answer_at"), F.count("*").alias("answers"))
    )


def distinct_votes(votes: DataFrame, columns: list[str]) -> DataFrame:
    """The listed vote columns with exact copies of a vote counted once (narrow before the shuffle)."""
    return dedup_by_id(votes.select("Id", *[c for c in columns if c != "Id"]))


def distinct_history(posthistory: DataFrame, columns: list[str]) -> DataFrame:
    return dedup_by_id(posthistory.select("Id", *[c for c in columns if c != "Id"]))


def month_of_naive(c: str) -> F.Column:
    """'yyyy-MM' of a zone-less UTC wall-clock value (formatting a zone-less value ignores zones)."""
    return F.date_format(F.col(c), "yyyy-MM")

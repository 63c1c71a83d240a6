"""Chance that a question gets an accepted answer, learned from older questions.

Features come only from the question's own columns (not AcceptedAnswerId or
AnswerCount).  A regularized logistic regression is fitted on questions created before the
cut-off and scores every later question; training and scoring run as distributed Spark jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.plans.common import question_accepted_flag
from sparkmart.session import ensure_checkpoint_dir
from sparkmart.sources.raw import RawTables

CUT_OFF = dt.datetime(2013, 1, 1)

# Features fed to the model.  Held-out checks on several scales showed score, views,
# favorites and comments carry the signal; text, time and tag features only added noise.
NUMERIC_FEATURES = ["score", "log_views", "favorites", "log_comments"]


def question_features(raw: RawTables) -> DataFrame:
    """One row per question with a non-NULL creation time: label and features."""
    posts = raw["posts"]
    q = question_accepted_flag(posts).where(F.col("CreaionDate").isNotNull())
    return q.select(
        F.col("Id").alias("post_id"),
        F.col("accepted").cast("double").alias("label"),
        F.col("CreaionDate"),
        F.log1p(F.greatest(F.coalesce("ViewCount", F.lit(0)), F.lit(0))).alias("log_views"),
        F.coalesce("Score", F.lit(0)).cast("double").alias("score"),
        F.log1p(F.greatest(F.coalesce("CommentCount", F.lit(0)), F.lit(0))).alias("log_comments"),
        F.coalesce("FavoriteCount", F.lit(0)).cast("double").alias("favorites"),
    )


def predict_accepted_answer(raw: RawTables, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """(post_id, probability) for every question created at or after ``cut_off`` (UTC)."""
    ensure_checkpoint_dir(raw.spark)
    feats = question_features(raw).checkpoint()
    cut = F.lit(cut_off).cast("timestamp_ntz")
    train = feats.where(F.col("CreaionDate") < cut)
    score = feats.where(F.col("CreaionDate") >= cut)
    # With nothing to learn from, every later question gets the uninformed score 0.5.
    if not train.limit(1).count() or not train.where("label = 1").limit(1).count():
        return score.select("post_id", F.lit(0.5).alias("probability"))
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="features", handleInvalid="keep")
    fitted = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0, maxIter=100).fit(assembler.transform(train))
    # Scores come from the coefficients by column arithmetic, so no model object travels to the executors.
    margin = F.lit(float(fitted.intercept))
    for name, weight in zip(NUMERIC_FEATURES, fitted.coefficients):
        margin = margin + F.col(name) * float(weight)
    return score.select("post_id", (1 / (1 + F.exp(-margin))).alias("probability"))


def run_predict_accepted_answer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return predict_accepted_answer(RawTables(spark, raw_dir))

"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes all that the one before it kept.  Its result is written as Parquet and read
again, so a lost executor never makes an earlier stage run twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkmart.llm.ngram_jaccard import keep_one_of_each
from sparkmart.llm.passage_dedup import remove_repeated_passages
from sparkmart.llm.quality_rules import keep_good
from sparkmart.llm.sentencepiece_codec import encode_texts
from sparkmart.llm.source_mixing import mixed_documents
from sparkmart.llm.tables import read_table
from sparkmart.session import new_work_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return remove_repeated_passages(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source meets its target size."""
    return mixed_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their texts."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model).drop("piece_text")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A change says what a document counted before and what it counts now: an insert has no old
count, a delete no new one, a revision both.  A batch of changes is summed to one signed row per
source, language and tokenizer, and added to the totals.  New totals and the batch's name are
published by a single commit, so a batch that is sent again changes nothing, and a stop in the
middle leaves the old totals in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.files import ship_file, shipped_path
from sparkmart.llm.tables import schema_with
from sparkmart.llm.word_encoder import word_encoder
from sparkmart.sources.store import VersionedStore, refresh_layer

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` without its text, with ``tokenizer`` (the vocabulary's file name) and ``n_tokens``.

    Whole texts are counted; a null text has no tokens.
    """
    file = ship_file(docs.sparkSession, vocabulary)
    others = docs.drop("text", "tokenizer", "n_tokens")
    names, at = others.columns, len(others.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped_path(file))
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                rows = batch.slice(start, 2000)
                _, counts = encoder.encode(rows.column(at))
                columns = [*rows.columns[:at], pa.array([file] * rows.num_rows), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "tokenizer", "n_tokens"])

    return docs.select(*others.columns, "text").mapInArrow(run, schema_with(others, "tokenizer string, n_tokens long"))


class TokenRollup:
    """Totals in a folder that every executor reaches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._store = VersionedStore(spark, folder)

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens), without groups that have no document left."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        if not self._store.exists("totals"):
            return self._spark.createDataFrame([], schema)
        return self._store.read("totals", schema)

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes once; false if a batch of this name was added before.

        ``changes`` has source, lang, tokenizer, old_tokens and new_tokens; null keys are groups
        of their own, rows with neither count change nothing, and other columns are ignored.
        Every row counts, repeated ones too.  Batches of several writers may overlap: one that
        finds the totals changed adds its batch again to the new ones.
        """
        return self._store.update(lambda version: self._apply(batch, changes, version))

    def _apply(self, batch: str, changes: DataFrame, version: int) -> bool:
        batches = self._spark.createDataFrame([(batch,)], "batch string")
        if self._store.exists("batches"):
            known = self._store.read("batches", "batch string")
            if known.where(F.col("batch") == batch).limit(1).count():
                return False
            batches = known.unionByName(batches)
        present = lambda c: F.col(c).isNotNull().cast("long")
        signed = changes.select(
            *KEYS,
            (present("new_tokens") - present("old_tokens")).alias("documents"),
            (F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))).cast("long").alias("tokens"),
        )
        totals = self.totals().unionByName(signed).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        tables = {"totals": totals.where("documents != 0 or tokens != 0"), "batches": batches}
        refresh_layer(self._spark, tables, self._folder, ["totals", "batches"], seen=version)
        return True

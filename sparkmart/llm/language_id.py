"""Language of web pages by fusing independent evidence with Bayes' rule.

* Text: how likely the visible text is in each language, from letter trigrams of documents
  whose language is known.
* Markup: how often pages of a language declare one language or another.
* Address: what a host's pages are written in.  A host's shares are smoothed by those of its
  domain, these by those of the address suffix, and these by those of all pages, so a host with
  few pages leans on the levels above it.

The last two are counted over all pages, by what their text alone suggests.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import checked_broadcast, read_table
from sparkmart.session import ensure_checkpoint_dir

#: Hashed trigrams; the model has one number for each of them and every language.
TRIGRAMS = 1 << 13
#: Languages with fewer documents are not learned.
LEAST_DOCUMENTS = 5
#: Trigrams of one text depend on each other; together they weigh like so many independent ones.
MOST_EVIDENCE = 30.0
#: Pages that a level of the address hierarchy needs to weigh as much as the level above it.
SMOOTHING = 5.0

_UNSEEN = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", re.DOTALL | re.IGNORECASE)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)"


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of hashed trigrams of letters; anything else counts as a space."""
    data = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint32)
    data = np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, 32)
    if len(data) < 3:
        return np.zeros(TRIGRAMS, dtype=np.int64)
    codes = ((data[:-2] << 16) | (data[1:-1] << 8) | data[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(32 - 13), minlength=TRIGRAMS)


def learn_trigrams(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (text, lang) and the log share of each trigram in each of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + trigram_counts(text.encode())
            for lang, counts in sums.items():
                seen = np.flatnonzero(counts)
                columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "trigram", "n"])

    known = docs.select("text", F.lower("lang").alias("lang")).where(F.col("text").isNotNull() & F.col("lang").rlike("^[a-z]{2,3}$"))
    languages = [r["lang"] for r in known.groupBy("lang").count().where(F.col("count") >= LEAST_DOCUMENTS).orderBy("lang").collect()]
    counts = np.ones((len(languages), TRIGRAMS))
    summed = known.where(F.col("lang").isin(languages)).mapInArrow(run, "lang string, trigram long, n long").groupBy("lang", "trigram")
    for row in summed.agg(F.sum("n").alias("n")).collect():  # at most one row per language and trigram
        counts[languages.index(row["lang"]), row["trigram"]] += row["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _text_evidence(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Log likelihood of each page's visible text by language, and the language it suggests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, len(languages)))
            for row, html in enumerate(batch.column(1).to_pylist()):
                counts = trigram_counts(_UNSEEN.sub(" ", html or "").encode())
                counts[trigram_counts(b"   ").argmax()] = 0
                scores[row] = model @ counts * min(1.0, MOST_EVIDENCE / max(1, counts.sum()))
            best = [languages[i] if s.any() else None for i, s in zip(scores.argmax(axis=1), scores)]
            columns = [batch.column(0), *batch.columns[2:], pa.array(list(scores), pa.list_(pa.float64())), pa.array(best, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "host", "declared", "evidence", "text_lang"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1)).alias("host")
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1)).alias("declared")
    return pages.select(F.col("page_id").cast("long"), "html", host, declared).mapInArrow(
        run, "page_id long, host string, declared string, evidence array<double>, text_lang string"
    )


def _shares(counts: DataFrame, level: str, above: Column, languages: list[str]) -> Column:
    """Shares of the languages at one level, smoothed by those of the level above."""
    total = sum((F.col(f"{level}_{lang}") for lang in languages), F.lit(0))
    return F.array(*[(F.col(f"{level}_{lang}") + SMOOTHING * above[i]) / (total + SMOOTHING) for i, lang in enumerate(languages)])


def _host_priors(found: DataFrame, languages: list[str]) -> DataFrame:
    """(host, prior): the shares of the languages on every host, smoothed level by level."""
    votes = lambda level: [F.sum((F.col("text_lang") == lang).cast("long")).alias(f"{level}_{lang}") for lang in languages]
    again = lambda lower, level: [F.sum(f"{lower}_{lang}").alias(f"{level}_{lang}") for lang in languages]
    labels = F.split("host", r"\.")
    hosts = found.fillna("", ["text_lang"]).groupBy("host").agg(*votes("host"))
    hosts = hosts.withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")).withColumn(
        "suffix", F.element_at(labels, -1)
    ).checkpoint()
    domains = hosts.groupBy("domain", "suffix").agg(*again("host", "domain"))
    suffixes = domains.groupBy("suffix").agg(*again("domain", "suffix"))
    every = suffixes.agg(*again("suffix", "all"))
    even = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    every = every.select(_shares(every, "all", even, languages).alias("above"))
    for counts, level, key in ((suffixes, "suffix", None), (domains, "domain", "suffix"), (hosts, "host", "domain")):
        joined = counts.join(every, key) if key else counts.crossJoin(F.broadcast(every))  # one row of overall shares
        every = joined.select(level, _shares(joined, level, F.col("above"), languages).alias("above"))
    return every.withColumnRenamed("above", "prior")


def identify(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """(page_id, lang, probability, text_lang, declared) for every row of ``pages``.

    ``pages`` has page_id, url and html; ``documents`` has text and lang.  Null or unusual
    addresses share one empty host, pages without text rest on the other evidence, and a
    declared language that was not learned says nothing.  Ties go to the first language in
    alphabetical order.  Repeated rows are judged alike, other columns are ignored, and without
    any learned language ``lang`` is null.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    languages, model = learn_trigrams(documents)
    if not languages:
        return pages.selectExpr("page_id", "string(null) lang", "double(null) probability", "string(null) text_lang", "string(null) declared")
    found = _text_evidence(pages, languages, model).checkpoint()
    # How often pages that read like one language declare another: a square table of counts.
    told = np.ones((len(languages), len(languages)))
    pairs = found.where(F.col("declared").isin(languages) & F.col("text_lang").isNotNull()).groupBy("text_lang", "declared").count()
    for row in pairs.collect():
        told[languages.index(row["text_lang"]), languages.index(row["declared"])] += row["count"]
    told = np.log(told / told.sum(axis=1, keepdims=True))
    markup = [
        F.coalesce(*[F.when(F.col("declared") == other, F.lit(float(told[i, j]))) for j, other in enumerate(languages)], F.lit(0.0))
        for i in range(len(languages))
    ]
    joined = found.join(checked_broadcast(_host_priors(found, languages)), "host")
    summed = joined.withColumn(
        "fused", F.array(*[F.col("evidence")[i] + markup[i] + F.log(F.col("prior")[i]) for i in range(len(languages))])
    ).withColumn("top", F.array_max("fused"))
    names = F.array(*[F.lit(lang) for lang in languages])
    odds = F.aggregate("fused", F.lit(0.0), lambda total, value: total + F.exp(value - F.col("top")))
    return summed.select(
        "page_id", F.get(names, (F.array_position("fused", F.col("top")) - 1).cast("int")).alias("lang"), (1 / odds).alias("probability"),
        "text_lang", F.nullif("declared", F.lit("")).alias("declared"),
    )


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every page, learned from the documents."""
    return identify(read_table(spark, sf_dir, "pages"), read_table(spark, sf_dir, "documents"))

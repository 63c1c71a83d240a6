"""Passages of benchmark items in documents: find them, and remove them or the documents.

Texts are compared by their words: runs of letters, digits and characters beyond ASCII, with A-Z
as a-z.  A window is ``width`` consecutive words of an item, or all words of a shorter item.  The
hashes of all windows are broadcast in parts of a fixed size, and every window of every document
is looked up there; the words of each hit are then compared with those of the item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import checked_broadcast, read_table

WIDTH = 10
#: Windows whose hashes are broadcast at a time.
PART = 1_000_000

#: Characters that belong to no word, as they stand in a regular expression's brackets.
GAPS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text; none for a null."""
    words = F.split(F.translate(text, _UPPER, _LOWER), f"[{GAPS}]+")
    return F.coalesce(F.filter(words, lambda w: w != ""), F.array().cast("array<string>"))


def _hashes(width: int) -> Column:
    """A hash for each window of ``width`` words, in order."""
    return F.expr(
        f"if(size(words) < {width}, array(), transform(sequence(1, size(words) - {width} + 1), i -> xxhash64({width}, slice(words, i, {width}))))"
    )


def item_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """(words, width, key, items): every distinct window with its hash and the ids of its items.

    Takes (item_id, text).  Items without words have no window.  Those without an id are searched
    for, but not listed.
    """
    whole = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    whole = whole.where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(width)))
    windows = whole.select("item_id", "width", F.explode_outer(F.expr("transform(sequence(1, size(words) - width + 1), i -> slice(words, i, width))")).alias("words"))
    return windows.groupBy("words", "width").agg(F.collect_set("item_id").alias("items")).withColumn("key", F.xxhash64("width", "words"))


def _rows(docs: DataFrame) -> DataFrame:
    """The ids of documents with a hash that tells rows with the same id and different texts apart."""
    return docs.select(F.col("doc_id").alias("leak_doc"), F.xxhash64("doc_id", "text").alias("leak_row"), words_of(F.col("text")).alias("words"))


def _hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(leak_doc, leak_row, start, end, items): every occurrence of a window."""
    found = windows.groupBy("width").agg(F.count("*").alias("windows")).orderBy("width").collect()
    widths, parts = [r.width for r in found], -(-sum(r.windows for r in found) // PART)
    none = F.array().cast("array<bigint>")
    # An outer explode, as Spark would otherwise filter by the size of the list and build it twice.
    hashed = _rows(docs).withColumn("hashes", F.concat(none, *map(_hashes, widths)))
    places = hashed.select("leak_doc", "leak_row", "words", F.posexplode_outer("hashes").alias("place", "key"))
    keys = windows.select("key", "width").distinct()
    # The hashes of shorter windows come first in a document's list.
    before = reduce(
        lambda total, w: total + F.when(F.col("width") > w, F.greatest(F.size("words") - w + 1, F.lit(0))).otherwise(0), widths, F.lit(0)
    )
    looked_up = [
        places.join(F.broadcast(keys.where(F.pmod("key", F.lit(parts)) == part)), "key")
        .withColumn("start", F.col("place") - before)
        .select("leak_doc", "leak_row", "start", "width", F.slice("words", F.col("start") + 1, F.col("width")).alias("words"))
        for part in range(max(parts, 1))
    ]
    hits = reduce(DataFrame.unionByName, looked_up).join(checked_broadcast(windows.drop("key")), ["width", "words"])
    return hits.select("leak_doc", "leak_row", "start", (F.col("start") + F.col("width")).alias("end"), "items").distinct()


def leaked_spans(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """(leak_doc, leak_row, spans, items) for every document that holds a window of an item.

    ``spans`` are the stretches of words (from ``start`` up to ``end``, from 0) inside occurrences,
    those that overlap or touch as one; ``items`` are the sorted ids, as text, of the items found.
    """
    hits = _hits(docs, item_windows(benchmark, width).checkpoint())
    row = ["leak_doc", "leak_row"]
    before = "over (partition by leak_doc, leak_row order by start, end rows between unbounded preceding and 1 preceding)"
    opens = hits.withColumn("opens", F.expr(f"int(start > coalesce(max(end) {before}, -1))"))
    spans = opens.withColumn("span", F.expr("sum(opens) over (partition by leak_doc, leak_row order by start, end)"))
    spans = spans.groupBy(*row, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("items").alias("items"))
    return spans.groupBy(*row).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"),
    )


def _same_row(doc_id: str, row: str) -> Column:
    return F.col(doc_id).eqNullSafe(F.col("leak_doc")) & (F.col(row) == F.col("leak_row"))


def leak_report(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its words, those inside occurrences, and the items found.

    A null text has no words.  Repeated rows are reported each; rows that share an id are judged by
    their own text.  An empty benchmark leaves every document clean.  Other columns are ignored.
    """
    found = leaked_spans(docs, benchmark, width)
    sizes = _rows(docs).select(F.col("leak_doc").alias("doc_id"), F.col("leak_row").alias("of"), F.size("words").cast("long").alias("n_words"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return sizes.join(found, _same_row("doc_id", "of"), "left").select(
        "doc_id", "n_words", F.coalesce(hit, F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, width: int = WIDTH) -> DataFrame:
    """``docs`` without the words inside occurrences, or without the documents that hold any.

    A word goes with the characters up to the next word.  All other text and all columns stay.
    """
    found = leaked_spans(docs, benchmark, width)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("of"))
    if whole_documents:
        return rows.join(checked_broadcast(found.select("leak_doc", "leak_row")), _same_row("id", "of"), "left_anti").select("row.*")
    joined = rows.join(checked_broadcast(found.select("leak_doc", "leak_row", "spans")), _same_row("id", "of"), "left")
    pieces = F.regexp_extract_all("row.text", F.lit(f"([^{GAPS}]+[{GAPS}]*)"), F.lit(1))
    kept = F.filter(pieces, lambda piece, i: ~F.exists("spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    left = F.concat(F.regexp_extract("row.text", f"^[{GAPS}]*", 0), F.array_join(kept, ""))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(left)
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def run_leak_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return leak_report(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))

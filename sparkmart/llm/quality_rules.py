"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Everything is built-in SQL functions over arrays of the document's own words and lines, so a
document is judged inside the task that reads it, without a shuffle and without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import read_table

#: White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and as at be by for from in is it of on that the this to was with "
    "au avec ce dans de des du elle en est et il la le les ou par pas pour que qui sur un une "
    "als auf das dem den der die ein eine ist mit nicht sich sie und von zu "
    "con del el es las lo los no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure, or the ratio of two, that a document keeps between two bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def passes(self) -> Column:
        value = F.col(self.measure).cast("double")
        if self.per:
            value = value / F.greatest(F.col(self.per), F.lit(1))
        bounds = F.lit(True)
        if self.at_least is not None:
            bounds = bounds & (value >= self.at_least)
        if self.at_most is not None:
            bounds = bounds & (value <= self.at_most)
        return bounds


#: What a document must satisfy at the least, whatever else is asked of it.
BASE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)

#: Further bounds, wide enough for clean prose in any of the languages above.
RULES = (
    Rule("word_length", "word_chars", per="n_words", at_least=2.0, at_most=15.0),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.05),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Windows are sorted by a 64-bit hash with their positions, so repeats stand side by side:
    the cost stays near n log n for a text of any length.
    """
    window = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, words[i + 1], words[i + 2]).alias("window"), i.alias("at")),
    )

    def repeated(ordered: Column) -> Column:
        same = lambda entry, other: F.coalesce(F.get(ordered, other)["window"] == entry["window"], F.lit(False))
        return F.filter(ordered, lambda entry, i: same(entry, i - 1) | same(entry, i + 1))

    # A one-element array binds the sorted windows to a name; otherwise each step would sort again.
    found = F.transform(F.array(F.array_sort(window)), repeated)[0]
    places = F.array_sort(F.transform(found, lambda entry: entry["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["words"] + at + 3 - F.greatest(seen["end"], at)).alias("words"), (at + 3).alias("end")),
    )
    return covered["words"]


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one column per measure that rules can name; a null text counts as empty.

    Words and lines are bound once per row, and all measures come out of one generator.  A later
    filter on them therefore can't make Spark work them out again for every use.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    solid_lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = F.struct(whole.alias("text"), F.array_remove(F.split(whole, BLANKS), "").alias("words"), solid_lines.alias("lines"))

    def measured(part: Column) -> Column:
        words, lines = part["words"], part["lines"]
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(part["text"], F.lit(SYMBOLS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_words(words),
            "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in found.items()])

    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names], F.inline(F.transform(F.array(parts), measured)))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES, text: str = "text") -> DataFrame:
    """``docs`` with all measures, ``base_failed`` and ``kept``.

    Each row is judged on its own, so repeated rows get the same verdict and an empty table
    stays empty.  A null or empty text has no words and fails the base rules.  Columns of
    ``docs`` that carry the name of a measure or verdict are replaced.
    """
    base_failed, passed = F.lit(False), F.lit(True)
    for rule in base:
        base_failed = base_failed | ~rule.passes()
    for rule in rules:
        passed = passed & rule.passes()
    return measures(docs, text).withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & passed)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that all rules keep, with the columns they came with."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    judged = judge(docs.select(row.alias("row"), F.col("text").alias("text")))
    return judged.where("kept").select("row.*")


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words"
    )

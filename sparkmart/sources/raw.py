"""The eight raw exports of the question-and-answer community, as received.

Columns keep their source names and spelling (``CreaionDate`` and ``LasActivityDate``
in posts).  Times are zone-less wall-clock values meant as UTC; only ``Id`` is
never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, n != "Id") for n, t in cols])


L, I, S, T, D = LongType(), IntegerType(), StringType(), TimestampNTZType(), DateType()

RAW_SCHEMAS: dict[str, StructType] = {
    "users": _schema(
        ("Id", L), ("Reputation", I), ("CreationDate", T), ("DisplayName", S),
        ("LastAccessDate", T), ("WebsiteUrl", S), ("Location", S), ("AboutMe", S),
        ("Views", I), ("UpVotes", I), ("DownVotes", I), ("AccountId", L), ("Age", I),
        ("ProfileImageUrl", S),
    ),
    "posts": _schema(
        ("Id", L), ("PostTypeId", I), ("AcceptedAnswerId", L), ("CreaionDate", T), ("Score", I),
        ("ViewCount", I), ("Body", S), ("OwnerUserId", L), ("LasActivityDate", T), ("Title", S),
        ("Tags", S), ("AnswerCount", I), ("CommentCount", I), ("FavoriteCount", I),
        ("LastEditorUserId", L), ("LastEditDate", T), ("CommunityOwnedDate", T), ("ParentId", L),
        ("ClosedDate", T), ("OwnerDisplayName", S), ("LastEditorDisplayName", S),
    ),
    "posthistory": _schema(
        ("Id", L), ("PostHistoryTypeId", I), ("PostId", L), ("RevisionGUID", S),
        ("CreationDate", T), ("UserId", L), ("Text", S), ("Comment", S), ("UserDisplayName", S),
    ),
    "votes": _schema(
        ("Id", L), ("PostId", L), ("VoteTypeId", I), ("CreationDate", D), ("UserId", L),
        ("BountyAmount", I),
    ),
    "comments": _schema(
        ("Id", L), ("PostId", L), ("Score", I), ("Text", S), ("CreationDate", T), ("UserId", L),
        ("UserDisplayName", S),
    ),
    "badges": _schema(("Id", L), ("UserId", L), ("Name", S), ("Date", T)),
    "postlinks": _schema(
        ("Id", L), ("CreationDate", T), ("PostId", L), ("RelatedPostId", L), ("LinkTypeId", I)
    ),
    "tags": _schema(
        ("Id", L), ("TagName", S), ("Count", I), ("ExcerptPostId", L), ("WikiPostId", L)
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def canonical_name(name: str) -> str:
    """Table lookup ignores case and underscores: ``postHistory`` is ``posthistory``."""
    key = name.replace("_", "").lower()
    if key not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}")
    return key


def read_raw_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet export ``<base_dir>/<name>.parquet`` with its declared schema."""
    key = canonical_name(name)
    return spark.read.schema(RAW_SCHEMAS[key]).parquet(f"{base_dir.rstrip('/')}/{key}.parquet")


class RawTables:
    """Lazily opened raw exports under one folder, looked up by case-insensitive name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        key = canonical_name(name)
        if key not in self._cache:
            self._cache[key] = read_raw_table(self.spark, self.base_dir, key)
        return self._cache[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: self[n] for n in RAW_TABLES}

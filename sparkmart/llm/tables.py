"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, by Spark's own reader."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def schema_with(df: DataFrame, added: str) -> StructType:
    """The columns of ``df`` followed by those of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


#: Rows and bytes that a broadcast may have; a frame with more is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def _bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes."""
    total = F.lit(16)
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            total += F.coalesce(F.octet_length(name), F.lit(0)) + 16
        elif kind == "array<string>":
            total += F.coalesce(F.octet_length(F.array_join(name, "")) + 16 * F.size(name), F.lit(0)) + 16
        elif kind.startswith("array"):
            total += F.coalesce(F.size(name), F.lit(0)) * 24 + 16
        else:
            total += 8
    return total


def checked_broadcast(small: DataFrame) -> DataFrame:
    """``small`` with a broadcast hint if its rows and bytes show that it is small, else as it is."""
    rows, size = small.limit(BROADCAST_ROWS + 1).agg(F.count("*"), F.sum(_bytes(small).cast("long"))).first()
    return F.broadcast(small) if rows <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES else small

"""Literal code tables made from inline rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, schema: StructType, rows: Sequence[tuple]) -> DataFrame:
    """A small local relation with a fixed schema; safe to broadcast by construction."""
    return spark.createDataFrame(list(rows), schema)

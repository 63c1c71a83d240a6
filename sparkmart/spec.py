"""Declarative table specifications.

A ``TableSpec`` holds everything the jobs need to know about one output table: its
columns and Spark types, primary key, required columns, text length limits,
foreign keys with their delete and update rules, and column defaults.  Projection,
integrity checks, quarantine and DDL are all driven from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Default that stands for "the load time" in ``TableSpec.defaults``.
AS_OF = object()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str = "block"  # cascade | set_null | block
    on_update: str = "block"  # cascade | block


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def not_null(self) -> list[str]:
        """Key columns first, then the other required columns, without repeats."""
        seen: list[str] = []
        for c in (*self.primary_key, *self.required):
            if c not in seen:
                seen.append(c)
        return seen

    @property
    def has_long_texts(self) -> bool:
        """Whether a column may hold text of any length."""
        return any(isinstance(f.dataType, StringType) and f.name not in self.lengths for f in self.schema.fields)

    def ddl_schema(self) -> StructType:
        """The schema with key and required columns marked non-nullable."""
        req = set(self.not_null)
        return StructType(
            [StructField(f.name, f.dataType, f.name not in req) for f in self.schema.fields]
        )


_TYPES: dict[str, DataType] = {
    "long": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema_of(text: str) -> StructType:
    """Turn ``'a long, b string'`` into a nullable StructType (flat column lists only)."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

"""Type conversion for JSON values read as strings. An invalid value does not affect the others."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.numbers import finite_number, whole_number


@dataclass(frozen=True)
class JsonType:
    """A type mapping: read as Arrow type `raw`, with string scalars, then `convert` to `sql`."""

    raw: pa.DataType
    sql: str
    convert: Callable[[Column], Column]


def _parse_boolean(raw: Column) -> Column:
    return F.when(raw.isin("true", "false"), raw == "true")


TEXT = JsonType(pa.string(), "string", lambda raw: raw)
NUMBER = JsonType(pa.string(), "double", finite_number)
INTEGER = JsonType(pa.string(), "bigint", whole_number)
BOOLEAN = JsonType(pa.string(), "boolean", _parse_boolean)


def list_of(element_type: JsonType) -> JsonType:
    return JsonType(
        pa.list_(element_type.raw),
        f"array<{element_type.sql}>",
        lambda raw: F.transform(raw, element_type.convert),
    )


def object_of(**fields: JsonType) -> JsonType:
    def convert(raw: Column) -> Column:
        values = [
            field_type.convert(raw[name]).alias(name)
            for name, field_type in fields.items()
        ]
        return F.when(raw.isNotNull(), F.struct(*values))

    raw = pa.struct([(name, field_type.raw) for name, field_type in fields.items()])
    sql_fields = ",".join(
        f"{name}:{field_type.sql}" for name, field_type in fields.items()
    )
    return JsonType(raw, f"struct<{sql_fields}>", convert)

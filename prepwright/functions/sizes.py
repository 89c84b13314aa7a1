"""Row size estimates in bytes, for size checks that run on the executors."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from prepwright.functions.sql_text import quote_identifier, total

FIELD_BYTES = 8


def fixed_row_bytes(schema: StructType) -> tuple[int, bool]:
    """Return the fixed size of a row in bytes, and whether the schema is entirely fixed-width."""
    return _fixed_bytes(schema), not any(
        _variable_bytes(quote_identifier(field.name), field.dataType)
        for field in schema
    )


def row_bytes(schema: StructType) -> str:
    """Return SQL for the size of a row in bytes."""
    variable_terms = (
        term
        for field in schema
        for term in _variable_bytes(quote_identifier(field.name), field.dataType)
    )
    return total([f"{_fixed_bytes(schema)}L", *variable_terms])


def _fixed_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return sum(_fixed_bytes(field.dataType) for field in data_type)
    return 2 * FIELD_BYTES if isinstance(data_type, DecimalType) else FIELD_BYTES


def _variable_bytes(value: str, data_type: DataType) -> list[str]:
    if isinstance(data_type, (StringType, BinaryType)):
        return [f"coalesce(octet_length({value}), 0L)"]
    if isinstance(data_type, StructType):
        return [
            term
            for field in data_type
            for term in _variable_bytes(
                f"{value}.{quote_identifier(field.name)}", field.dataType
            )
        ]
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_bytes(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        item_bytes = total(
            [
                str(_fixed_bytes(data_type.elementType)),
                *_variable_bytes("item", data_type.elementType),
            ]
        )
        return [
            f"coalesce(aggregate({value}, 0L, (before, item) -> before + {item_bytes}), 0L)"
        ]
    return []

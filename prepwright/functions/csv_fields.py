"""SQL expressions for splitting a CSV line into fields and parsing typed values."""

from __future__ import annotations

from collections.abc import Sequence

from prepwright.functions.sql_text import text

# Field values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "NULL", "NaN")

# Matches a comma followed by either a well-formed quoted field or everything up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
ZERO_FRACTION_PATTERN = r"\.0*\z"
NUMBER_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
}

# Ordered narrowest to widest; inference picks the first type that fits every value in the column.
INFERRED_TYPES = ("bigint", "double", "string")


def split_fields(line: str) -> str:
    """Return SQL that splits a line into unquoted fields. Lines without quotes, the common case, skip the regex."""
    is_quoted = (
        """startswith(field, '"') AND endswith(field, '"') AND length(field) > 1"""
    )
    unquoted = f"""IF({is_quoted}, replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    regex_split = f"transform(regexp_extract_all(concat(',', {line}), {text(FIELD_PATTERN)}, 1), field -> {unquoted})"
    return f"""IF(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def nullify_markers(field: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Return SQL that replaces null markers with null."""
    return f"IF({field} IN ({', '.join(map(text, null_markers))}), NULL, {field})"


def cast_or_null(value: str, data_type: str) -> str:
    """Return SQL that casts to ``data_type``, or null if invalid. Stricter than CAST, which accepts ``1d``."""
    if data_type == "string":
        return value
    if data_type not in NUMBER_PATTERNS:
        return f"try_cast({value} AS {data_type})"
    return f"IF({value} RLIKE {text(NUMBER_PATTERNS[data_type])}, try_cast({value} AS {data_type}), NULL)"


def cast_or_fail(value: str, data_type: str) -> str:
    """Return SQL that casts to ``data_type`` or raises. Accepts other tools' "" for null and 2.0 for an integer."""
    if data_type == "string":
        return value
    candidates = value, f"regexp_replace({value}, {text(ZERO_FRACTION_PATTERN)}, '')"
    casts = (f"try_cast({candidate} AS {data_type})" for candidate in candidates)
    error = f"raise_error({text(f'Not a value of type {data_type}: ')} || {value})"
    return f"IF({value} != '', coalesce({', '.join(casts)}, {error}), NULL)"


def inferred_type(value: str) -> str:
    """Return a SQL aggregate naming the narrowest type that fits all values, or 'string' if all are null."""
    cases = " ".join(
        f"WHEN {cast_or_null(value, dtype)} IS NOT NULL THEN {i}"
        for i, dtype in enumerate(INFERRED_TYPES)
    )
    return f"coalesce(get(array({', '.join(map(text, INFERRED_TYPES))}), max(CASE {cases} END)), 'string')"

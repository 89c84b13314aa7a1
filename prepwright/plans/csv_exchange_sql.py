"""DuckDB reference queries for the jobs in ``csv_exchange``. Assumes well-formed CSV quoting."""

from prepwright.plans.common_sql import CLEAN_PROPERTIES
from prepwright.sources.catalog import TABLE_SCHEMAS, CUSTOMERS, FLOWERS

# Split each line into unquoted `fields`; `texts` holds the same values with null markers converted to null.
_LINES = """(
SELECT *,
       [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(raw_line || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields,
       [if(f IN ('', 'NA', 'NULL', 'NaN'), NULL, f) FOR f IN fields] AS texts
FROM export_lines WHERE raw_line <> '')"""


def _type_check_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return "true"
    if data_type == "double":
        return f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS {data_type}) IS NOT NULL)"


def _validated_lines_sql(
    lines_sql: str, table: str, positions: list[str], header_check: str
) -> str:
    fields = [
        (name, data_type, f"texts[{position}]")
        for (name, data_type), position in zip(TABLE_SCHEMAS[table].items(), positions)
    ]
    type_checks = " AND ".join(
        f"({expr} IS NULL OR {_type_check_sql(expr, data_type)})"
        for _, data_type, expr in fields
    )
    return f"""
SELECT file_name, line_no, if({header_check} AND len(texts) = {len(fields)} AND {type_checks}, 'ok', 'rejected') AS status,
       {", ".join(f"if(status = 'ok', try_cast({expr} AS {data_type}), NULL) AS {name}" for name, data_type, expr in fields)}
FROM ({lines_sql})"""


CUSTOMER_CSV_LINES = _validated_lines_sql(
    f"FROM {_LINES} WHERE dataset = 'customers' AND line_no > 1",
    CUSTOMERS,
    ["1", "2", "3", "4", "5"],
    "true",
)

FLOWER_CSV_LINES = _validated_lines_sql(
    f"""WITH lines AS (FROM {_LINES} WHERE dataset = 'flowers'),
    headers AS (SELECT file_name, [replace(lower(f), '.', '_') FOR f IN fields] AS names FROM lines WHERE line_no = 1)
    FROM lines LEFT JOIN headers USING (file_name) WHERE line_no > 1""",
    FLOWERS,
    [f"list_position(names, '{name}')" for name in TABLE_SCHEMAS[FLOWERS]],
    f"list_sort(names) = {sorted(TABLE_SCHEMAS[FLOWERS])}",
)

INFERRED_CSV_TYPES = f"""
WITH lines AS {_LINES},
header_fields AS (
    SELECT file_name, raw_line AS header, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM lines WHERE line_no = 1),
cells AS (
    SELECT h.file_name, column_no, column_name, texts[column_no] AS v
    FROM header_fields h LEFT JOIN lines l ON l.file_name = h.file_name AND raw_line <> header AND len(texts) = width)
SELECT file_name, column_no, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(v) = count(*) FILTER ({_type_check_sql("v", "bigint")}) THEN 'bigint'
            WHEN count(v) = count(*) FILTER ({_type_check_sql("v", "double")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(v) AS n_present
FROM cells GROUP BY file_name, column_no, column_name"""

EXPORTED_PROPERTIES = f"SELECT * FROM {CLEAN_PROPERTIES}"

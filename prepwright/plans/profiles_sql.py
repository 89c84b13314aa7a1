"""DuckDB reference queries for the jobs in ``profiles``."""

from prepwright.plans.common_sql import (
    SUMMARY_AGGREGATES,
    FENCE_AGGREGATES,
    CLEAN_PROPERTIES,
    unpivot_sql,
    table_summary,
    top_values,
    columns_of_type,
    nan_to_null,
)
from prepwright.plans.extract_sql import EXTRACT_TYPES, PROPERTY_EXTRACT
from prepwright.sources.catalog import (
    TABLE_SCHEMAS,
    CUSTOMERS,
    FLOWERS,
    PREDICTIONS,
    PROPERTIES,
)

_MEASURE_COLUMNS = columns_of_type(PROPERTIES, "int", "double")
_TEXT_COLUMNS = columns_of_type(PROPERTIES, "string")
_UNPIVOTED_MEASURES = unpivot_sql(CLEAN_PROPERTIES, _MEASURE_COLUMNS, keep="id")
_FENCES = f"(SELECT column_name, {FENCE_AGGREGATES} FROM {_UNPIVOTED_MEASURES} GROUP BY column_name HAVING count(DISTINCT v) > 20)"

PROPERTY_SUMMARY = table_summary(
    PROPERTY_EXTRACT,
    {
        name: data_type
        for name, data_type in EXTRACT_TYPES.items()
        if name not in ("id", "parcelid")
    },
)

TABLE_SHAPES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows, {len(TABLE_SCHEMAS[table])} AS n_columns FROM {table}"
    for table in (PROPERTIES, PREDICTIONS, CUSTOMERS, FLOWERS)
)

COLUMN_INFO = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type,
    count(*) AS n_rows, {len(TABLE_SCHEMAS[table])} AS n_columns, count({name}) AS n_present, n_rows - n_present AS n_missing
    FROM {nan_to_null(table)}"""
    for table in (PROPERTIES, PREDICTIONS, CUSTOMERS, FLOWERS)
    for column_no, (name, data_type) in enumerate(TABLE_SCHEMAS[table].items(), start=1)
)

NUMERIC_DESCRIPTIONS = f"""
SELECT column_name, count(v) AS n_present, {SUMMARY_AGGREGATES}
FROM (SELECT unnest({_MEASURE_COLUMNS}) AS column_name) names LEFT JOIN {_UNPIVOTED_MEASURES} numbers USING (column_name)
GROUP BY column_name"""

TEXT_DESCRIPTIONS = f"""
WITH texts AS {unpivot_sql(CLEAN_PROPERTIES, _TEXT_COLUMNS, "VARCHAR")},
counts AS (
    SELECT column_name, count(v) AS n_present, count(DISTINCT v) AS n_distinct
    FROM (SELECT unnest({_TEXT_COLUMNS}) AS column_name) names LEFT JOIN texts USING (column_name) GROUP BY column_name)
SELECT * FROM counts LEFT JOIN {top_values("texts")} tops USING (column_name)"""

COUNTY_PROFILES = f"""
SELECT fips, column_name, count(v) AS n_present, count(*) - count(v) AS n_missing, {SUMMARY_AGGREGATES}
FROM {unpivot_sql(CLEAN_PROPERTIES, ["calculatedfinishedsquarefeet", "yearbuilt", "taxvaluedollarcnt"], keep="fips")}
WHERE fips IS NOT NULL GROUP BY fips, column_name"""

MISSING_BY_COLUMN = f"""
SELECT n_missing AS num_rows_missing, round_even(n_missing / nullif(n_rows, 0) * 100, 0)::INT AS percent_rows_missing,
       count(*) AS num_cols
FROM ({COLUMN_INFO}) WHERE table_name = '{PROPERTIES}' GROUP BY ALL"""

MISSING_BY_ROW = f"""
SELECT gaps AS num_cols_missing, round_even(gaps / {len(TABLE_SCHEMAS[PROPERTIES])} * 100, 0)::INT AS percent_cols_missing,
       count(*) AS num_rows
FROM (SELECT {" + ".join(f"({name} IS NULL)::INT" for name in TABLE_SCHEMAS[PROPERTIES])} AS gaps FROM {CLEAN_PROPERTIES}) GROUP BY ALL"""

VALUE_COUNTS = f"""
SELECT column_name, v AS value_text, count(*) AS n_rows
FROM {unpivot_sql(CLEAN_PROPERTIES, ["fips", "assessmentyear", "propertyzoningdesc", "taxdelinquencyflag"], "VARCHAR")}
WHERE v IS NOT NULL GROUP BY ALL"""

COUNTY_YEAR_COUNTS = f"""
SELECT fips, yearbuilt, count(*) AS n_rows, row_number() OVER (ORDER BY fips, yearbuilt) AS sort_no
FROM {CLEAN_PROPERTIES} WHERE fips IS NOT NULL AND yearbuilt IS NOT NULL GROUP BY fips, yearbuilt"""

DISTINCT_ZONING_CODES = f"""
SELECT row_number() OVER (ORDER BY propertyzoningdesc NULLS LAST) AS sort_no, propertyzoningdesc
FROM {CLEAN_PROPERTIES} GROUP BY propertyzoningdesc"""

CONTINUOUS_FEATURES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(DISTINCT {name}) AS n_distinct, n_distinct > 20 AS is_continuous
    FROM {CLEAN_PROPERTIES}"""
    for name in columns_of_type(PROPERTIES, "bigint", "int", "double")
    if name not in ("id", "parcelid")
)

OUTLIER_FENCES = f"""
SELECT column_name, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (v < lower_fence) AS n_below, count(*) FILTER (v > upper_fence) AS n_above
FROM {_UNPIVOTED_MEASURES} numbers JOIN {_FENCES} fences USING (column_name) GROUP BY ALL"""

OUTLIER_VALUES = f"""
SELECT id, column_name, v AS outlier_value, lower_fence, upper_fence
FROM {_UNPIVOTED_MEASURES} numbers JOIN {_FENCES} fences USING (column_name) WHERE v NOT BETWEEN lower_fence AND upper_fence"""

ZIP_TAX_OUTLIERS = f"""
WITH homes AS (SELECT id, regionidzip, taxvaluedollarcnt AS v FROM {CLEAN_PROPERTIES}),
fences AS (SELECT regionidzip, {FENCE_AGGREGATES} FROM homes GROUP BY regionidzip HAVING count(DISTINCT v) > 20)
SELECT id, regionidzip, v AS taxvaluedollarcnt, lower_fence, upper_fence
FROM homes JOIN fences USING (regionidzip) WHERE v NOT BETWEEN lower_fence AND upper_fence"""

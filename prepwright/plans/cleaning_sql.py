"""DuckDB reference queries for the jobs in ``cleaning``."""

from prepwright.plans.common_sql import CLEAN_PROPERTIES, unpivot_sql, columns_of_type
from prepwright.plans.extract_sql import EXTRACT_TYPES, PROPERTY_EXTRACT
from prepwright.plans.profiles_sql import COLUMN_INFO
from prepwright.sources.catalog import TABLE_SCHEMAS, PROPERTIES

_EXTRACT_DATA_COLUMNS = list(EXTRACT_TYPES)[2:]
_PROPERTY_DATA_COLUMNS = list(TABLE_SCHEMAS[PROPERTIES])[2:]
_PROPERTY_COLUMN_INFO = (
    f"(SELECT * FROM ({COLUMN_INFO}) WHERE table_name = '{PROPERTIES}')"
)


def _pruned_extract_ctes(required_share: float) -> str:
    """Build the CTEs for the cleaning steps up to and including ``dense_rows``."""
    return f"""
acquired AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({PROPERTY_EXTRACT})),
homes AS (SELECT * FROM acquired WHERE coalesce(unitcnt, 0) NOT IN (2, 3, 4)),
fields AS {unpivot_sql("homes", _EXTRACT_DATA_COLUMNS, "VARCHAR", keep="row_no")},
dense_columns AS (
    SELECT unnest({_EXTRACT_DATA_COLUMNS}) AS column_name
    EXCEPT SELECT column_name FROM fields GROUP BY ALL HAVING (count(*) - count(v)) / count(*) > 1 - {required_share}::DOUBLE),
dense_rows AS (
    SELECT row_no, count(*)::INT AS n_columns, (count(*) - count(v))::INT AS n_missing
    FROM fields JOIN dense_columns USING (column_name)
    GROUP BY row_no HAVING n_missing / n_columns <= 1 - {required_share}::DOUBLE)"""


WRANGLED_HOMES = f"""
WITH {_pruned_extract_ctes(0.75)}
SELECT id, parcelid, logerror, n_columns, n_missing FROM homes JOIN dense_rows USING (row_no)"""

_TRIMMED_CTES = f"""{_pruned_extract_ctes(0.8)},
trimmed AS (
    SELECT *, count(*) OVER () AS n, floor(0.005::DOUBLE * n) AS tail FROM homes JOIN dense_rows USING (row_no)
    QUALIFY row_number() OVER (ORDER BY taxvaluedollarcnt NULLS LAST, id, logerror NULLS LAST)
        BETWEEN tail + 1 AND n - tail)"""

# The study's rows before the random split is assigned.
STUDY_ROWS = f"""
WITH {_TRIMMED_CTES}
SELECT id, parcelid, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, fips, yearbuilt, taxvaluedollarcnt,
       logerror, fullbathcnt
FROM trimmed"""

CLEANING_FUNNEL = f"""
WITH {_TRIMMED_CTES},
sizes AS (SELECT count(*) AS n, floor(0.8::DOUBLE * count(*)) AS kept, floor(0.7::DOUBLE * kept) AS train FROM trimmed),
stages(stage_no, stage, n_rows) AS (
    SELECT 1, 'extract', count(*) FROM acquired
    UNION ALL SELECT 2, 'single_unit', count(*) FROM homes
    UNION ALL SELECT 3, 'dense_columns', count(*) FROM homes
    UNION ALL SELECT 4, 'dense_rows', count(*) FROM dense_rows
    UNION ALL SELECT 5, 'trimmed', n FROM sizes
    UNION ALL SELECT 6, 'train', train FROM sizes
    UNION ALL SELECT 7, 'validate', kept - train FROM sizes
    UNION ALL SELECT 8, 'test', n - kept FROM sizes)
SELECT stage_no, stage, n_rows::BIGINT AS n_rows,
       if(stage_no < 3, {len(_EXTRACT_DATA_COLUMNS)}, (SELECT count(*) FROM dense_columns))::INT AS n_columns
FROM stages"""

SINGLE_UNIT_PROPERTIES = f"SELECT id, parcelid, unitcnt FROM {CLEAN_PROPERTIES} WHERE coalesce(unitcnt, 0) NOT IN (2, 3, 4)"

SPARSE_COLUMN_REPORT = f"""
SELECT column_name, column_no, n_missing, n_rows = 0 OR n_missing / n_rows <= 1 - 0.8::DOUBLE AS is_kept
FROM {_PROPERTY_COLUMN_INFO}"""

DENSE_PROPERTY_ROWS = f"""
SELECT id, parcelid, {" + ".join(f"({c} IS NULL)::INT" for c in columns_of_type(PROPERTIES, "double", "string"))} AS n_missing
FROM {CLEAN_PROPERTIES} WHERE n_missing <= 4"""

PRUNED_ROLL_INFO = f"""
WITH kept AS (SELECT * FROM {_PROPERTY_COLUMN_INFO} WHERE n_rows = 0 OR n_missing / n_rows <= 0.25),
fields AS (
    SELECT * FROM {unpivot_sql(CLEAN_PROPERTIES, TABLE_SCHEMAS[PROPERTIES], "VARCHAR", keep="id")} fields JOIN kept USING (column_name)),
dense AS (
    SELECT id FROM properties_2017
    EXCEPT SELECT id FROM fields WHERE column_no > 2 GROUP BY id HAVING (count(*) - count(v)) / count(*) > 0.25),
counts AS (SELECT column_name, count(v) AS filled FROM fields JOIN dense USING (id) GROUP BY column_name)
SELECT column_name, row_number() OVER (ORDER BY kept.column_no)::INT AS column_no, data_type,
       (SELECT count(*) FROM dense) AS n_rows, count(*) OVER ()::INT AS n_columns, coalesce(filled, 0) AS n_present,
       (SELECT count(*) FROM dense) - coalesce(filled, 0) AS n_missing
FROM kept LEFT JOIN counts USING (column_name)"""

MISSING_THRESHOLD_SWEEP = f"""
WITH percents AS (SELECT column_percent, unnest([50, 75, 80, 95]) AS row_percent
                  FROM (SELECT unnest([50, 75, 80, 95]) AS column_percent)),
kept AS (
    SELECT * FROM (SELECT *, unnest([50, 75, 80, 95]) AS column_percent FROM {_PROPERTY_COLUMN_INFO} WHERE column_no > 2)
    WHERE n_rows = 0 OR n_missing / n_rows <= 1 - column_percent / 100),
names AS (
    SELECT column_percent, count(*) AS n_columns, string_agg(column_name, ',' ORDER BY column_no) AS kept_columns
    FROM kept GROUP BY ALL),
gaps AS (
    SELECT column_percent, id, (count(*) - count(v)) / count(*) AS share
    FROM {unpivot_sql(CLEAN_PROPERTIES, _PROPERTY_DATA_COLUMNS, "VARCHAR", keep="id")} fields JOIN kept USING (column_name) GROUP BY ALL)
SELECT column_percent, row_percent, coalesce(any_value(n_columns), 0)::INT AS n_columns,
       (SELECT count(*) FROM properties_2017) - count(*) FILTER (share > 1 - row_percent / 100) AS n_rows,
       coalesce(any_value(kept_columns), '') AS kept_columns
FROM percents LEFT JOIN names USING (column_percent) LEFT JOIN gaps USING (column_percent)
GROUP BY column_percent, row_percent"""

_TAX_VALUE_ROW_NUMBER = "row_number() OVER (ORDER BY taxvaluedollarcnt NULLS LAST, id)"

TAX_VALUE_ORDER = f"SELECT id, taxvaluedollarcnt, {_TAX_VALUE_ROW_NUMBER} AS sort_no FROM {CLEAN_PROPERTIES}"

TRIMMED_TAX_VALUES = f"""
SELECT id, parcelid, taxvaluedollarcnt
FROM (SELECT *, {_TAX_VALUE_ROW_NUMBER} AS place, count(*) OVER () AS n, floor(0.005::DOUBLE * n) AS tail FROM {CLEAN_PROPERTIES})
WHERE place > tail AND place <= n - tail"""

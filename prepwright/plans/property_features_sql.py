"""DuckDB reference queries for the jobs in ``property_features``."""

from prepwright.plans.common_sql import CLEAN_PROPERTIES, TRANSACTIONS


def _scaled(column: str) -> str:
    min_sql = f"(SELECT min({column}) FROM earlier)"
    range_sql = f"(SELECT max({column}) - min({column}) FROM earlier)"
    return f"({column} - {min_sql}) / if({range_sql} = 0, 1, {range_sql}) AS {column}_scaled"


def _level_index_join(column: str) -> str:
    levels_sql = f"SELECT DISTINCT {column} FROM sales WHERE year(transactiondate) < 2018 AND {column} IS NOT NULL"
    index_sql = (
        f"nullif(row_number() OVER (ORDER BY {column}) - 2, -1) AS {column}_index"
    )
    return f"LEFT JOIN (SELECT *, {index_sql} FROM ({levels_sql})) {column}_levels USING ({column})"


SCALED_MEASURES = f"""
WITH earlier AS (SELECT * FROM {CLEAN_PROPERTIES} WHERE assessmentyear < 2016)
SELECT id, {", ".join(map(_scaled, ["calculatedfinishedsquarefeet", "yearbuilt", "taxvaluedollarcnt", "poolcnt"]))}
FROM {CLEAN_PROPERTIES}"""

HEATING_INDICATORS = """
WITH heated AS (SELECT * FROM properties_2017 LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)),
levels AS (
    SELECT DISTINCT heatingorsystemdesc AS level FROM heated
    WHERE assessmentyear < 2016 AND level IS NOT NULL ORDER BY level OFFSET 1)
SELECT id, heatingorsystemdesc,
       coalesce((SELECT string_agg(if(level = heatingorsystemdesc, '1', '0'), '' ORDER BY level) FROM levels), '')
           AS indicators
FROM heated"""

SALE_LEVEL_INDEXES = f"""
WITH sales AS (SELECT id, transactiondate, logerror, parcelid, regionidzip, propertyzoningdesc FROM {TRANSACTIONS})
SELECT * FROM sales {" ".join(map(_level_index_join, ["parcelid", "regionidzip", "propertyzoningdesc"]))}"""

MEDIAN_SPLIT_LABELS = f"""
SELECT id, median(taxvaluedollarcnt) OVER () AS median_value, median(yearbuilt) OVER () AS median_year,
       if(taxvaluedollarcnt < median_value, 'bottom_50', 'top_50') AS tax_half,
       if(yearbuilt <= median_year, 'older_than_1961', 'newer_than_1961') AS prop_age
FROM {CLEAN_PROPERTIES}"""

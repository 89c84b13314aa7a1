"""DuckDB reference queries for the jobs in ``extract``."""

from prepwright.plans.common_sql import CLEAN_PROPERTIES, CLEAN_PREDICTIONS
from prepwright.sources.catalog import TABLE_SCHEMAS, LOOKUPS, PREDICTIONS, PROPERTIES

EXTRACT_TYPES = {
    **{
        name: data_type
        for name, data_type in TABLE_SCHEMAS[PROPERTIES].items()
        if "typeid" not in name or name == "heatingorsystemtypeid"
    },
    **TABLE_SCHEMAS[PREDICTIONS],
    **dict.fromkeys(LOOKUPS.values(), "string"),
}

DECODED_PROPERTIES = f"(SELECT * FROM {CLEAN_PROPERTIES} roll {' '.join(f'LEFT JOIN {name} USING ({name}id)' for name in LOOKUPS)})"

LATEST_PREDICTIONS = f"""
SELECT parcelid, logerror, transactiondate
FROM {CLEAN_PREDICTIONS} sales
JOIN (SELECT parcelid, max(transactiondate) AS transactiondate FROM predictions_2017 GROUP BY parcelid) last_dates
USING (parcelid, transactiondate)"""

DECODED_PROPERTY_TYPES = (
    f"SELECT id, parcelid, {', '.join(LOOKUPS.values())} FROM {DECODED_PROPERTIES}"
)

_SOLD_HOMES = f"""({LATEST_PREDICTIONS}) latest JOIN {DECODED_PROPERTIES} decoded USING (parcelid)
WHERE year(transactiondate) < 2018 AND latitude + longitude IS NOT NULL
  AND propertylandusedesc = 'Single Family Residential'"""

PROPERTY_EXTRACT = f"SELECT {', '.join(EXTRACT_TYPES)} FROM {_SOLD_HOMES}"

NUMBERED_EXTRACT = f"""
SELECT row_number() OVER (ORDER BY id, logerror NULLS LAST) - 1 AS row_no, * FROM ({PROPERTY_EXTRACT})"""

EXTRACT_WITH_ALL_CODES = (
    f"SELECT {', '.join(TABLE_SCHEMAS[PROPERTIES] | EXTRACT_TYPES)} FROM {_SOLD_HOMES}"
)

LAST_SALE_DATES = """
SELECT parcelid, max(transactiondate) AS last_date, count(transactiondate) AS n_sales,
       year(last_date) > 2017 AS is_past_cutoff
FROM predictions_2017 WHERE parcelid IS NOT NULL GROUP BY parcelid HAVING n_sales > 0"""

SINGLE_FAMILY_HOMES = f"""
SELECT {", ".join(name for name in EXTRACT_TYPES if name not in ("logerror", "transactiondate"))}
FROM {DECODED_PROPERTIES} WHERE latitude + longitude IS NOT NULL AND propertylandusedesc = 'Single Family Residential'"""

RECENT_HOME_SALES = f"""
SELECT id, parcelid, transactiondate, logerror, regionidzip, yearbuilt, taxvaluedollarcnt
FROM {CLEAN_PREDICTIONS} sales JOIN ({SINGLE_FAMILY_HOMES}) homes USING (parcelid)
WHERE transactiondate > (SELECT max(transactiondate) - 14 FROM predictions_2017)"""

PREVIOUS_SALE_ERRORS = f"""
SELECT sales.parcelid, transactiondate, logerror, previous_date, n_previous, previous_error
FROM {CLEAN_PREDICTIONS} sales ASOF JOIN (
    SELECT parcelid, transactiondate AS previous_date, count(*) AS n_previous, avg(logerror) AS previous_error
    FROM {CLEAN_PREDICTIONS} GROUP BY ALL
) days ON sales.parcelid = days.parcelid AND transactiondate > previous_date"""

EXTRACT_OUTCOMES = f"""
WITH homes AS (SELECT * FROM {DECODED_PROPERTIES} WHERE propertylandusedesc = 'Single Family Residential'),
located AS (SELECT parcelid, count(*) AS n FROM homes WHERE latitude + longitude IS NOT NULL GROUP BY parcelid)
SELECT * EXCLUDE (n), if(outcome = 'kept', n, 0) AS n_extract_rows FROM (
SELECT parcelid, logerror, transactiondate, n,
    CASE WHEN parcelid IS NULL OR transactiondate IS NULL THEN 'no_parcel_or_date'
         WHEN transactiondate < max(transactiondate) OVER (PARTITION BY parcelid) THEN 'superseded'
         WHEN year(transactiondate) > 2017 THEN 'after_cutoff'
         WHEN n > 0 THEN 'kept'
         WHEN parcelid IN (SELECT parcelid FROM homes) THEN 'no_location'
         WHEN parcelid IN (SELECT parcelid FROM properties_2017) THEN 'other_land_use'
         ELSE 'not_on_roll' END AS outcome
FROM {CLEAN_PREDICTIONS} sales LEFT JOIN located USING (parcelid))"""

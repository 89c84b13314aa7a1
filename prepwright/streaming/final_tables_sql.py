"""DuckDB reference queries for the streaming jobs' output after the full source table has been processed."""

from prepwright.plans.common_sql import (
    FENCE_AGGREGATES,
    CLEAN_PROPERTIES,
    CLEAN_PREDICTIONS,
    TRANSACTIONS,
    columns_of_type,
)
from prepwright.plans.error_study_sql import age_samples, welch
from prepwright.sources.catalog import PROPERTIES

ENRICHED_PREDICTIONS = f"""
SELECT id, parcelid, transactiondate, logerror, abs(logerror) AS absolute_error, fips, calculatedfinishedsquarefeet,
       yearbuilt, taxvaluedollarcnt
FROM {TRANSACTIONS} pairs JOIN propertylandusetype USING (propertylandusetypeid)
WHERE propertylandusedesc = 'Single Family Residential' AND latitude + longitude IS NOT NULL
  AND coalesce(unitcnt, 0) NOT IN (2, 3, 4)"""

ERROR_OUTLIERS = f"""
WITH fences AS (SELECT {FENCE_AGGREGATES} FROM (SELECT logerror AS v FROM {CLEAN_PREDICTIONS} WHERE year(transactiondate) < 2018))
SELECT parcelid, logerror, transactiondate, if(logerror < lower_fence, 'low', 'high') AS side, lower_fence, upper_fence
FROM {CLEAN_PREDICTIONS} sales JOIN fences ON logerror NOT BETWEEN lower_fence AND upper_fence"""

MONTHLY_AGE_TESTS = f"""
SELECT grp AS month_start, n1, n2, mean1, mean2, statistic, dof
FROM {welch(age_samples(TRANSACTIONS, "date_trunc('month', transactiondate)::DATE"), groups=None)}"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS n_present, count(*) - n_present AS n_missing,
    avg({name}) AS mean, stddev_samp({name}) AS std, min({name}) AS minimum, max({name}) AS maximum FROM {CLEAN_PROPERTIES}"""
    for name in columns_of_type(PROPERTIES, "double")
)

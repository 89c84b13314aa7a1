"""DuckDB reference queries for the jobs in ``error_distribution``."""

from prepwright.plans.cleaning import EXPLORED_COLUMNS
from prepwright.plans.common_sql import (
    CLEAN_PREDICTIONS,
    TRANSACTIONS,
    average_rank,
    unpivot_sql,
)


def histogram(unpivoted_table: str, num_bins: int) -> str:
    """Build SQL for the histogram bins, counts and densities of each column in an unpivoted table."""
    return f"""
WITH numbers AS (SELECT * FROM {unpivoted_table} WHERE v IS NOT NULL),
ranges AS (
    SELECT column_name, count(*) AS n, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS lo,
           (max(v) + margin - lo) / {num_bins} AS width
    FROM numbers GROUP BY column_name),
bins AS (
    SELECT *, lo + bin_no * width AS bin_low, lo + (bin_no + 1) * width AS bin_high
    FROM (SELECT *, unnest(range({num_bins}))::INT AS bin_no FROM ranges))
SELECT bins.column_name, bin_no, bin_low, bin_high, count(v) AS n_rows, count(v) / any_value(n * width) AS density
FROM bins LEFT JOIN numbers
  ON numbers.column_name = bins.column_name AND v >= bin_low AND v < if(bin_no = {num_bins - 1}, 'inf'::DOUBLE, bin_high)
GROUP BY ALL"""


EXPLORED_TRANSACTIONS = f"""
SELECT id, parcelid, {", ".join(EXPLORED_COLUMNS)}, abs(logerror) AS absolute_error FROM {TRANSACTIONS}"""

# The full population for the per-county samples.
COUNTY_CHART_POINTS = f"""
SELECT fips, id, logerror, abs(logerror) AS absolute_error, calculatedfinishedsquarefeet FROM {TRANSACTIONS}"""

FEATURE_HISTOGRAMS = f"SELECT * EXCLUDE (density) FROM ({histogram(unpivot_sql(TRANSACTIONS, EXPLORED_COLUMNS), 10)})"

ERROR_DENSITY = f"SELECT * EXCLUDE (column_name) FROM ({histogram(unpivot_sql(CLEAN_PREDICTIONS, ['logerror']), 30)})"

ERROR_QUANTILES = " UNION ALL ".join(
    f"""SELECT {per_mille} AS per_mille, count(logerror) AS n_present,
    quantile_cont(logerror, {per_mille} / 1000) AS quantile_value FROM {CLEAN_PREDICTIONS}"""
    for per_mille in (0, 5, 250, 500, 750, 995, 1000)
)

ERROR_AVERAGE_RANKS = f"SELECT *, {average_rank('logerror')} AS average_rank FROM {CLEAN_PREDICTIONS} WHERE logerror IS NOT NULL"

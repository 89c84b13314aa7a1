"""DuckDB reference queries for the jobs in ``error_study``.

Each test takes a table of samples ``(grp, in_first, v)`` and returns one row per ``grp``. P-values are
computed by numerically integrating the density functions.
"""

from itertools import combinations

from prepwright.plans.common_sql import (
    TRANSACTIONS,
    average_rank,
    normal_upper_tail,
    unpivot_sql,
    student_upper_tail,
)
from prepwright.plans.error_study import FEATURES

_FEATURES = list(FEATURES)
_SAMPLE_SIZE_AGGREGATES = (
    "count(*) FILTER (in_first) AS n1, count(*) FILTER (NOT in_first) AS n2"
)


def _complete_samples_sql(samples_sql: str, groups: str | None) -> str:
    """Build SQL for the complete rows, plus a null placeholder row for each of ``groups`` so it always appears."""
    complete_sql = f"SELECT grp, in_first, v FROM ({samples_sql}) WHERE in_first IS NOT NULL AND v IS NOT NULL"
    return (
        f"({complete_sql})"
        if groups is None
        else f"({complete_sql} UNION ALL SELECT unnest({groups}), NULL, NULL)"
    )


def levene(samples_sql: str, groups: str | None = "[0]") -> str:
    return f"""(
WITH distances AS (
    SELECT *, abs(v - median(v) OVER (PARTITION BY grp, in_first)) AS z FROM {_complete_samples_sql(samples_sql, groups)}),
centred AS (
    SELECT *, avg(z) OVER (PARTITION BY grp, in_first) AS own, avg(z) OVER (PARTITION BY grp) AS overall
    FROM distances),
tested AS (
    SELECT grp, {_SAMPLE_SIZE_AGGREGATES}, sum((z - own) ^ 2) AS within,
           if(n1 > 0 AND n2 > 0 AND within > 1e-24, (n1 + n2 - 2) * sum((own - overall) ^ 2) / within, NULL)
               AS statistic,
           greatest(n1 + n2 - 2, 1) AS dof
    FROM centred GROUP BY grp)
SELECT *, 2 * {student_upper_tail("sqrt(statistic)", "dof")} AS p_value FROM tested)"""


def mann_whitney(samples_sql: str, groups: str | None = "[0]") -> str:
    return f"""(
WITH ranked AS (
    SELECT *, {average_rank("v", "grp")} AS r, count(v) OVER (PARTITION BY grp, v) AS t
    FROM {_complete_samples_sql(samples_sql, groups)}),
tested AS (
    SELECT grp, {_SAMPLE_SIZE_AGGREGATES}, n1 + n2 AS n,
           if(n1 > 0 AND n2 > 0, sum(r) FILTER (in_first) - n1 * (n1 + 1) / 2, NULL) AS u_statistic,
           n1 * n2 / 12 * (n + 1 - sum(t * t - 1) FILTER (t > 0) / (n * (n - 1))) AS variance,
           if(u_statistic IS NOT NULL AND variance > 0, (abs(u_statistic - n1 * n2 / 2) - 0.5) / sqrt(variance), NULL)
               AS z_score
    FROM ranked GROUP BY grp)
SELECT *, if(z_score < 0, 1, 2 * {normal_upper_tail("z_score")}) AS p_value FROM tested)"""


def welch(samples_sql: str, groups: str | None = "[0]") -> str:
    return f"""(
WITH sides AS (
    SELECT grp, {_SAMPLE_SIZE_AGGREGATES}, avg(v) FILTER (in_first) AS mean1, avg(v) FILTER (NOT in_first) AS mean2,
           var_samp(v) FILTER (in_first) / n1 AS v1, var_samp(v) FILTER (NOT in_first) / n2 AS v2
    FROM {_complete_samples_sql(samples_sql, groups)} GROUP BY grp),
tested AS (
    SELECT *, if(v1 + v2 > 0, (mean1 - mean2) / sqrt(v1 + v2), NULL) AS statistic,
           if(v1 + v2 > 0, (v1 + v2) ^ 2 / (v1 ^ 2 / (n1 - 1) + v2 ^ 2 / (n2 - 1)), NULL) AS dof
    FROM sides)
SELECT *, 2 * {student_upper_tail("abs(statistic)", "dof")} AS p_value,
       {student_upper_tail("statistic", "dof")} AS p_greater
FROM tested)"""


def _rank_correlation(table: str, column_a: str, column_b: str) -> str:
    return f"""
SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS n_pairs,
       if(n_pairs >= 3 AND min(ra) < max(ra) AND min(rb) < max(rb), corr(ra, rb), NULL) AS rho
FROM (SELECT {average_rank(column_a)} AS ra, {average_rank(column_b)} AS rb FROM {table} WHERE {column_a} + {column_b} IS NOT NULL)"""


def area_spearman(table: str) -> str:
    return f"""(
SELECT n_pairs, rho, if(abs(rho) > 1 - 1e-14, 0, 2 * {student_upper_tail("t", "dof")}) AS p_value
FROM (SELECT *, greatest(n_pairs - 2, 1) AS dof, abs(rho) * sqrt(dof / greatest(1 - rho * rho, 1e-14)) AS t
      FROM ({_rank_correlation(table, "calculatedfinishedsquarefeet", "logerror")})))"""


def tax_samples(table: str) -> str:
    is_cheaper = (
        "coalesce(taxvaluedollarcnt < median(taxvaluedollarcnt) OVER (), false)"
    )
    return f"SELECT 0 AS grp, {is_cheaper} AS in_first, logerror AS v FROM {table}"


def age_samples(table: str, group_expr: str = "0") -> str:
    return f"""
SELECT {group_expr} AS grp, yearbuilt <= 1961 AS in_first, abs(logerror) AS v FROM {table} WHERE grp IS NOT NULL"""


_MEDIAN_VALUE = (
    f"(SELECT median(taxvaluedollarcnt) FROM {TRANSACTIONS}) AS median_value"
)

LEVENE_BY_TAX_VALUE = f"SELECT {_MEDIAN_VALUE}, n1, n2, statistic, p_value FROM {levene(tax_samples(TRANSACTIONS))}"

MANN_WHITNEY_BY_TAX_VALUE = f"""
SELECT {_MEDIAN_VALUE}, n1, n2, u_statistic, z_score, p_value FROM {mann_whitney(tax_samples(TRANSACTIONS))}"""

# Each recursive step multiplies a test's U frequency counts by one factor of the Gaussian binomial coefficient.
SMALL_SAMPLE_RANK_TESTS = f"""
WITH RECURSIVE samples AS MATERIALIZED (
    SELECT {{zone: regionidzip, month: date_trunc('month', transactiondate)::DATE}} AS grp, logerror AS v,
           coalesce(taxvaluedollarcnt < median(taxvaluedollarcnt) OVER (), false) AS in_first
    FROM {TRANSACTIONS} QUALIFY regionidzip IS NOT NULL AND transactiondate IS NOT NULL),
tests AS MATERIALIZED (
    SELECT *, least(n1, n2) BETWEEN 1 AND 8 AND n_values = n1 + n2 AS is_exact
    FROM {mann_whitney("FROM samples", groups=None)} approximated
    JOIN (SELECT grp, count(DISTINCT v) AS n_values FROM samples GROUP BY grp) spread USING (grp)),
ways(grp, small, large, step, u, n_ways, n_all) AS (
    SELECT grp, least(n1, n2), greatest(n1, n2), 0, u, (u = 0)::HUGEINT, 1::HUGEINT
    FROM (SELECT *, unnest(range(n1 * n2 + 1)) AS u FROM tests WHERE is_exact)
    UNION ALL
    SELECT grp, small, large, step + 1, u, sum(change) OVER (PARTITION BY grp, u % (step + 1) ORDER BY u),
           n_all * (large + step + 1) // (step + 1)
    FROM (SELECT *, n_ways - lag(n_ways, large + step + 1, 0) OVER (PARTITION BY grp ORDER BY u) AS change
          FROM ways WHERE step < small)),
tails AS (
    SELECT grp, least(1, 2 * sum(n_ways) / max(n_all)) AS exact_p FROM ways JOIN tests USING (grp)
    WHERE step = small AND u >= greatest(u_statistic, n1 * n2 - u_statistic) GROUP BY grp)
SELECT grp.zone AS regionidzip, grp.month AS month_start, n1, n2, u_statistic,
       CASE WHEN is_exact THEN 'exact' WHEN u_statistic IS NOT NULL THEN 'asymptotic' END AS p_method,
       coalesce(exact_p, p_value) AS p_value
FROM tests LEFT JOIN tails USING (grp)"""

SPEARMAN_AREA_ERROR = f"SELECT * FROM {area_spearman(TRANSACTIONS)}"

SPEARMAN_MATRIX = f"WITH pairs AS {TRANSACTIONS} " + " UNION ALL ".join(
    _rank_correlation("pairs", a, b)
    for a, b in combinations(sorted([*_FEATURES, "logerror"]), 2)
)

WELCH_BY_HOME_AGE = f"SELECT n1, n2, mean1, mean2, statistic, dof, p_value FROM {welch(age_samples(TRANSACTIONS))}"

WELCH_OLDER_HOMES_GREATER = f"""
SELECT alpha_percent, n1, n2, statistic, dof, p_greater AS p_value,
       coalesce(p_greater < alpha_percent / 100, false) AS is_rejected
FROM (SELECT *, unnest([5, 50]) AS alpha_percent FROM {welch(age_samples(TRANSACTIONS))})"""

HOME_AGE_TEST_BY_ZIP = f"""
SELECT grp AS regionidzip, n1, n2, mean1, mean2, statistic, dof, p_value
FROM {welch(age_samples(TRANSACTIONS, "regionidzip"), groups=None)}"""

ERROR_FEATURE_SCREEN = f"""
WITH sided AS MATERIALIZED (
    SELECT column_name AS grp, median(v) OVER (PARTITION BY column_name) AS median_value,
           v <= median_value AS in_first, abs(logerror) AS error
    FROM {unpivot_sql(TRANSACTIONS, _FEATURES, keep="logerror")} WHERE logerror IS NOT NULL),
samples AS (SELECT grp, in_first, error AS v FROM sided)
SELECT grp AS feature, median_value, l.n1, l.n2, l.statistic AS levene_w, l.p_value AS levene_p,
       m.u_statistic AS mann_whitney_u, m.p_value AS mann_whitney_p, w.statistic AS welch_t, w.p_value AS welch_p
FROM {levene("FROM samples", str(_FEATURES))} l
JOIN {mann_whitney("FROM samples", str(_FEATURES))} m USING (grp)
JOIN {welch("FROM samples", str(_FEATURES))} w USING (grp)
LEFT JOIN (SELECT DISTINCT grp, median_value FROM sided) medians USING (grp)"""

# The study's six hypothesis tests. Expects the training set in a table named ``train``.
TRAIN_ERROR_TESTS = f"""
SELECT test_name, (SELECT count(*) FROM train) AS n_train, n1, n2, statistic, p_value FROM (
    SELECT 'tax_levene' AS test_name, n1, n2, statistic, p_value FROM {levene(tax_samples("train"))}
    UNION ALL SELECT 'tax_mann_whitney', n1, n2, u_statistic, p_value FROM {mann_whitney(tax_samples("train"))}
    UNION ALL SELECT 'area_spearman', n_pairs, n_pairs, rho, p_value FROM {area_spearman("train")}
    UNION ALL SELECT 'age_levene', n1, n2, statistic, p_value FROM {levene(age_samples("train"))}
    UNION ALL SELECT 'age_welch', n1, n2, statistic, p_value FROM {welch(age_samples("train"))}
    UNION ALL SELECT 'age_welch_greater', n1, n2, statistic, p_greater FROM {welch(age_samples("train"))})"""

"""DuckDB reference queries for the jobs in ``segments`` that do not use random initialisation."""

_STORED_CENTRES = "[[25, 30, 80], [35, 90, 80], [45, 90, 20], [55, 40, 40]]::DOUBLE[][]"

_LABELLED_CUSTOMERS = f"""(
SELECT *, [(age - c[1]) ^ 2 + (annual_income - c[2]) ^ 2 + (spending_score - c[3]) ^ 2 FOR c IN {_STORED_CENTRES}] AS squares,
       list_min(squares) AS squared_distance,
       if(squared_distance IS NULL, NULL, list_position(squares, squared_distance) - 1) AS cluster_id
FROM mall_customers)"""

SEGMENT_FEATURES = """
SELECT *, CASE gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS gender_code,
       if(age BETWEEN 1 AND 80, (age <= 40)::INT, NULL) AS under_40,
       if(annual_income BETWEEN 1 AND 137, 1 + (annual_income > 20)::INT + (annual_income > 40)::INT, NULL)
           AS income_bins
FROM mall_customers"""

NEAREST_STORED_CENTRES = (
    f"SELECT customer_id, cluster_id, squared_distance FROM {_LABELLED_CUSTOMERS}"
)

STORED_CENTRE_INERTIA = f"""
SELECT *, sum(inertia) OVER () AS total_inertia FROM (
    SELECT cluster_id, count(squared_distance) AS n_points, avg(age) AS mean_age,
           avg(annual_income) AS mean_annual_income, avg(spending_score) AS mean_spending_score,
           coalesce(sum(squared_distance), 0) AS inertia
    FROM (SELECT unnest([0, 1, 2, 3]) AS cluster_id) segments LEFT JOIN {_LABELLED_CUSTOMERS} labelled USING (cluster_id)
    GROUP BY cluster_id)"""

CUSTOMER_CHART_POINTS = """
WITH complete AS (
    FROM mall_customers WHERE age IS NOT NULL AND annual_income IS NOT NULL AND spending_score IS NOT NULL)
SELECT 'age' AS x_column, age AS x_value, spending_score, count(*) AS n_customers, avg(annual_income) AS mean_shade
FROM complete GROUP BY ALL
UNION ALL
SELECT 'annual_income', annual_income, spending_score, count(*), avg(age) FROM complete GROUP BY ALL"""

SEGMENT_SILHOUETTES = f"""
WITH points AS MATERIALIZED (FROM {_LABELLED_CUSTOMERS} WHERE cluster_id IS NOT NULL),
distances AS (
    SELECT p.customer_id, p.cluster_id, q.cluster_id AS other_id, avg(
        (p.age::DOUBLE - q.age) ^ 2 + (p.annual_income::DOUBLE - q.annual_income) ^ 2
        + (p.spending_score::DOUBLE - q.spending_score) ^ 2) AS distance
    FROM points p JOIN points q ON p.customer_id != q.customer_id GROUP BY ALL),
scores AS (
    SELECT cluster_id, min(distance) FILTER (other_id = cluster_id) AS a,
           min(distance) FILTER (other_id != cluster_id) AS b,
           if(a IS NULL, 0 * b, (b - a) / greatest(a, b)) AS score
    FROM distances GROUP BY customer_id, cluster_id)
SELECT cluster_id, (SELECT count(*) FROM points WHERE cluster_id = segments.cluster_id) AS n_points,
       (SELECT avg(score) FROM scores WHERE cluster_id = segments.cluster_id) AS mean_silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM (SELECT unnest([0, 1, 2, 3]) AS cluster_id) segments"""

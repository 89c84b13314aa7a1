"""DuckDB reference queries for the jobs in ``customers``."""

from prepwright.plans.common_sql import table_summary

ALL_CUSTOMERS = (
    "SELECT customer_id, gender, age, annual_income, spending_score FROM mall_customers"
)

CUSTOMER_SUMMARY = table_summary(
    ALL_CUSTOMERS,
    {"gender": "string", "age": "int", "annual_income": "int", "spending_score": "int"},
)

FIRST_CUSTOMERS = """
SELECT row_number() OVER (ORDER BY customer_id)::INT AS sort_no, * FROM mall_customers QUALIFY sort_no <= 5"""

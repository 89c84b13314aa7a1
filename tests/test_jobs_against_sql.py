"""Check each job expressible in SQL against its reference query, on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import pytest

from prepwright.plans import (
    cleaning,
    cleaning_sql,
    csv_exchange,
    csv_exchange_sql,
    customers,
    customers_sql,
    error_distribution,
    error_distribution_sql,
    error_study,
    error_study_sql,
    extract,
    extract_sql,
    profiles,
    profiles_sql,
    property_features,
    property_features_sql,
    segments,
    segments_sql,
)
from tests.comparing import assert_same_table, run_sql

SOURCES = ("sample", "awkward", "degenerate", "empty")
JOBS = {
    extract.property_extract: extract_sql.PROPERTY_EXTRACT,
    extract.property_single_file_cache: extract_sql.NUMBERED_EXTRACT,
    extract.recent_home_sales: extract_sql.RECENT_HOME_SALES,
    extract.latest_predictions: extract_sql.LATEST_PREDICTIONS,
    extract.decode_property_types: extract_sql.DECODED_PROPERTY_TYPES,
    extract.last_sale_dates: extract_sql.LAST_SALE_DATES,
    extract.single_family_homes: extract_sql.SINGLE_FAMILY_HOMES,
    extract.previous_sale_errors: extract_sql.PREVIOUS_SALE_ERRORS,
    extract.extract_reconciliation: extract_sql.EXTRACT_OUTCOMES,
    profiles.table_shapes: profiles_sql.TABLE_SHAPES,
    profiles.property_summary: profiles_sql.PROPERTY_SUMMARY,
    profiles.column_info: profiles_sql.COLUMN_INFO,
    profiles.describe_numeric: profiles_sql.NUMERIC_DESCRIPTIONS,
    profiles.describe_text: profiles_sql.TEXT_DESCRIPTIONS,
    profiles.county_profiles: profiles_sql.COUNTY_PROFILES,
    profiles.missing_by_column: profiles_sql.MISSING_BY_COLUMN,
    profiles.missing_by_row: profiles_sql.MISSING_BY_ROW,
    profiles.value_counts: profiles_sql.VALUE_COUNTS,
    profiles.county_year_counts: profiles_sql.COUNTY_YEAR_COUNTS,
    profiles.distinct_zoning_codes: profiles_sql.DISTINCT_ZONING_CODES,
    profiles.continuous_features: profiles_sql.CONTINUOUS_FEATURES,
    profiles.outlier_fences: profiles_sql.OUTLIER_FENCES,
    profiles.outlier_values: profiles_sql.OUTLIER_VALUES,
    profiles.zip_tax_outliers: profiles_sql.ZIP_TAX_OUTLIERS,
    cleaning.property_wrangle: cleaning_sql.WRANGLED_HOMES,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    cleaning.single_unit_properties: cleaning_sql.SINGLE_UNIT_PROPERTIES,
    cleaning.drop_sparse_columns: cleaning_sql.SPARSE_COLUMN_REPORT,
    cleaning.drop_sparse_rows: cleaning_sql.DENSE_PROPERTY_ROWS,
    cleaning.missing_threshold_sweep: cleaning_sql.MISSING_THRESHOLD_SWEEP,
    cleaning.pruned_roll_info: cleaning_sql.PRUNED_ROLL_INFO,
    cleaning.sort_by_tax_value: cleaning_sql.TAX_VALUE_ORDER,
    cleaning.trim_tax_value_tails: cleaning_sql.TRIMMED_TAX_VALUES,
    property_features.minmax_scale: property_features_sql.SCALED_MEASURES,
    property_features.one_hot_encode: property_features_sql.HEATING_INDICATORS,
    property_features.sparse_one_hot_encode: property_features_sql.SALE_LEVEL_INDEXES,
    property_features.median_split_labels: property_features_sql.MEDIAN_SPLIT_LABELS,
    error_distribution.explored_transactions: error_distribution_sql.EXPLORED_TRANSACTIONS,
    error_distribution.feature_histograms: error_distribution_sql.FEATURE_HISTOGRAMS,
    error_distribution.error_density: error_distribution_sql.ERROR_DENSITY,
    error_distribution.error_quantiles: error_distribution_sql.ERROR_QUANTILES,
    error_distribution.error_average_ranks: error_distribution_sql.ERROR_AVERAGE_RANKS,
    error_study.levene_by_tax_value: error_study_sql.LEVENE_BY_TAX_VALUE,
    error_study.mann_whitney_by_tax_value: error_study_sql.MANN_WHITNEY_BY_TAX_VALUE,
    error_study.small_sample_rank_tests: error_study_sql.SMALL_SAMPLE_RANK_TESTS,
    error_study.spearman_area_error: error_study_sql.SPEARMAN_AREA_ERROR,
    error_study.spearman_matrix: error_study_sql.SPEARMAN_MATRIX,
    error_study.welch_by_home_age: error_study_sql.WELCH_BY_HOME_AGE,
    error_study.welch_older_homes_greater: error_study_sql.WELCH_OLDER_HOMES_GREATER,
    error_study.home_age_test_by_zip: error_study_sql.HOME_AGE_TEST_BY_ZIP,
    error_study.screen_error_features: error_study_sql.ERROR_FEATURE_SCREEN,
    customers.customer_acquire: customers_sql.ALL_CUSTOMERS,
    customers.customer_summary: customers_sql.CUSTOMER_SUMMARY,
    customers.preview_customers: customers_sql.FIRST_CUSTOMERS,
    segments.customer_segment_features: segments_sql.SEGMENT_FEATURES,
    segments.assign_stored_centres: segments_sql.NEAREST_STORED_CENTRES,
    segments.stored_centre_inertia: segments_sql.STORED_CENTRE_INERTIA,
    segments.customer_scatter_points: segments_sql.CUSTOMER_CHART_POINTS,
    segments.segment_silhouette: segments_sql.SEGMENT_SILHOUETTES,
    csv_exchange.customer_csv_load: csv_exchange_sql.CUSTOMER_CSV_LINES,
    csv_exchange.flower_csv_load: csv_exchange_sql.FLOWER_CSV_LINES,
    csv_exchange.csv_type_inference: csv_exchange_sql.INFERRED_CSV_TYPES,
    csv_exchange.property_csv_export: csv_exchange_sql.EXPORTED_PROPERTIES,
}


@pytest.fixture(scope="module")
def outcome(spark, sample, awkward, degenerate, empty):
    """Return a function that maps a job and source name to the job's result and the reference SQL result.

    Each job runs on all sources concurrently because it spends most of its time waiting for Spark.
    """
    sources = dict(zip(SOURCES, (sample, awkward, degenerate, empty)))

    def run_job_and_sql(job, source):
        return job(spark, source).toArrow(), run_sql(JOBS[job], source)

    @lru_cache(maxsize=1)
    def run_on_all_sources(job):
        with ThreadPoolExecutor(len(sources)) as pool:
            return {
                name: pool.submit(run_job_and_sql, job, source)
                for name, source in sources.items()
            }

    return lambda job, name: run_on_all_sources(job)[name].result()


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(outcome, job, source):
    assert_same_table(*outcome(job, source))

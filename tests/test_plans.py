"""Query plans scale to large tables by pruning columns and avoiding unnecessary shuffles."""

import re

import pytest

from prepwright.operators.sampling import with_split
from prepwright.plans import (
    cleaning,
    error_distribution,
    error_study,
    extract,
    profiles,
    property_features,
    segments,
)
from prepwright.sources.catalog import CUSTOMERS, LOOKUPS, load
from tests.watching import (
    count_spark_jobs,
    get_physical_plan,
    count_scratch_rows_written,
    get_shuffled_columns,
)


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_welch_test_reads_only_tested_columns_and_join_key(as_if_large, sample):
    plan = get_physical_plan(error_study.welch_by_home_age(as_if_large, sample))
    read_schemas = sorted(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == [
        "parcelid:bigint,logerror:double",
        "parcelid:bigint,yearbuilt:double",
    ]


def test_extract_pushes_down_filters_and_broadcasts_only_lookups(as_if_large, sample):
    plan = get_physical_plan(extract.build_extract(as_if_large, sample))
    assert "IsNotNull(latitude)" in plan and "IsNotNull(transactiondate)" in plan
    assert "pooltypeid" not in plan
    assert len(re.findall(r"^\(\d+\) BroadcastExchange", plan, re.MULTILINE)) == 7


@pytest.mark.parametrize("tables", ["sample", "larger_sample"])
def test_extract_shuffles_each_table_once_without_lookup_descriptions(
    as_if_large, request, tables
):
    result = extract.build_extract(as_if_large, request.getfixturevalue(tables))
    assert re.search(
        r"PushedFilters: .*(EqualTo|In)\(propertylandusetypeid",
        get_physical_plan(result),
    )
    shuffled_columns = get_shuffled_columns(result)
    assert [
        sum(name in columns for columns in shuffled_columns)
        for name in ("logerror", "latitude")
    ] == [1, 1]
    assert not set(LOOKUPS.values()) & set().union(*shuffled_columns)


def test_sampling_adds_no_shuffles_or_scratch_writes(as_if_large, larger_sample):
    results = []
    rows_written = count_scratch_rows_written(
        as_if_large,
        lambda: results.append(
            error_distribution.error_scatter_sample(as_if_large, larger_sample)
        ),
    )
    assert not rows_written
    assert count_shuffles(results[0]) == count_shuffles(
        extract.transactions(as_if_large, larger_sample, ["id", "logerror"])
    )
    assert (
        results[0].collect()
        == error_distribution.error_scatter_sample(as_if_large, larger_sample).collect()
    )


def test_error_study_materializes_only_required_columns_of_training_rows(
    spark, larger_sample, tmp_path
):
    n_extract = extract.property_extract(
        spark, larger_sample, cache=str(tmp_path)
    ).count()
    n_jobs = []

    def run_study():
        error_study.property_error_study(
            spark, larger_sample, cache=str(tmp_path)
        ).collect()

    rows_written = count_scratch_rows_written(
        spark, lambda: n_jobs.append(count_spark_jobs(spark, run_study))
    )
    extract_writes = {
        columns: n for columns, n in rows_written.items() if "fips" in columns
    }
    assert set().union(*extract_writes) <= {
        *extract.LABELS,
        *cleaning.EXPLORED_COLUMNS,
        "_copies",
    }
    assert sum(extract_writes.values()) < 0.6 * n_extract
    assert n_jobs[0] < 130


def test_clean_split_computes_cutoffs_on_projection_and_returns_stored_rows(
    spark, larger_sample, tmp_path
):
    results, n_jobs = [], []

    def run_clean_split():
        results.append(
            cleaning.property_clean_split(spark, larger_sample, output=str(tmp_path))
        )
        results[0].toArrow()

    rows_written = count_scratch_rows_written(
        spark, lambda: n_jobs.append(count_spark_jobs(spark, run_clean_split))
    )
    assert list(rows_written) == [(*cleaning.TRIM_ORDER, "_copies")]
    assert all("home_splits" in path for path in results[0].inputFiles())
    assert n_jobs[0] <= 52


@pytest.mark.parametrize(
    "job, expected",
    [
        (extract.decode_property_types, 0),
        (cleaning.trim_tax_value_tails, 0),
        (profiles.zip_tax_outliers, 0),
        (property_features.median_split_labels, 0),
        (segments.assign_stored_centres, 0),
        (extract.latest_predictions, 1),
        (cleaning.sort_by_tax_value, 1),
        (error_distribution.error_average_ranks, 1),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(as_if_large, sample, job, expected):
    result = job(as_if_large, sample)
    assert count_shuffles(result) == expected
    assert "SinglePartition" not in get_physical_plan(result)


def test_keyed_split_does_not_shuffle(as_if_large, sample):
    assert (
        count_shuffles(
            with_split(
                load(as_if_large, sample, CUSTOMERS),
                ["customer_id"],
                stratify_by=["gender"],
            )
        )
        == 0
    )

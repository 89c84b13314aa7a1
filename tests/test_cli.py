"""Tests for the command-line interface."""

import pytest

from prepwright import cli
from prepwright.sources.catalog import CUSTOMERS, load
from prepwright.sources.stored import read_table


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


@pytest.mark.parametrize(
    "job", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS], ids=lambda job: job.__name__
)
def test_help_shows_job_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_job_that_writes_tables_requires_output_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["property-wrangle", "tables"])
    assert "--output" in capsys.readouterr().err


def test_passes_options_to_job_and_saves_result(spark, sample, tmp_path, capsys):
    run(spark, "sample-customers", sample, "--n", 3, "--seed", 5, "--save", tmp_path)
    assert read_table(spark, f"{tmp_path}/sample_customers").count() == 3
    assert "draw_no" in capsys.readouterr().out


def test_completeness_thresholds_are_configurable(spark, sample, tmp_path):
    path_args = "--cache", tmp_path, "--output", tmp_path
    run(
        spark,
        "property-wrangle",
        sample,
        "--column-share",
        0,
        "--row-share",
        0,
        *path_args,
    )
    assert (
        read_table(spark, f"{tmp_path}/homes").columns
        == read_table(spark, f"{tmp_path}/property_extract").columns
    )


def test_streaming_job_processes_available_files_and_terminates(
    spark, sample, tmp_path
):
    customers_df = load(spark, sample, CUSTOMERS)
    customers_df.repartition(2).write.parquet(f"{tmp_path}/landing")
    run(
        spark,
        "segment-arrivals",
        tmp_path / "landing",
        "--files-per-batch",
        1,
        "--output",
        tmp_path / "output",
    )
    assert (
        read_table(spark, f"{tmp_path}/output/customer_segments").count()
        == customers_df.count()
    )

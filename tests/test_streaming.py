"""Test that streaming jobs produce the same tables regardless of arrival order, failures and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from prepwright.plans.extract_sql import LATEST_PREDICTIONS
from prepwright.plans.segments import DEFAULT_SEGMENT_MODEL
from prepwright.plans.segments_sql import NEAREST_STORED_CENTRES
from prepwright.sources.catalog import CUSTOMERS, PREDICTIONS, PROPERTIES
from prepwright.sources.stored import StoredTable, read_table
from prepwright.streaming import final_tables_sql
from prepwright.streaming.batches import read_parquet_stream
from prepwright.streaming.customers import adapt_centres, segment_arrivals
from prepwright.streaming.predictions import (
    enrich_predictions,
    flag_error_outliers,
    keep_latest_predictions,
    latest_predictions_table,
    track_home_age_test,
)
from prepwright.streaming.properties import keep_column_profile
from tests.brute_force import get_complete_points, find_nearest_centres
from tests.comparing import assert_same_table, run_sql

SEGMENT_SIZES = f"SELECT cluster_id, count(*) AS n_customers FROM ({NEAREST_STORED_CENTRES}) GROUP BY ALL"
N_FILES = 3

# Job -> (streamed input table, whether it also reads the static source, reference SQL per output table).
JOBS = {
    keep_latest_predictions: (
        PREDICTIONS,
        False,
        {"latest_predictions": LATEST_PREDICTIONS},
    ),
    enrich_predictions: (
        PREDICTIONS,
        True,
        {"enriched_predictions": final_tables_sql.ENRICHED_PREDICTIONS},
    ),
    flag_error_outliers: (
        PREDICTIONS,
        True,
        {"error_outliers": final_tables_sql.ERROR_OUTLIERS},
    ),
    track_home_age_test: (
        PREDICTIONS,
        True,
        {"monthly_age_tests": final_tables_sql.MONTHLY_AGE_TESTS},
    ),
    keep_column_profile: (
        PROPERTIES,
        False,
        {"column_profile": final_tables_sql.COLUMN_PROFILE},
    ),
    segment_arrivals: (
        CUSTOMERS,
        False,
        {"customer_segments": NEAREST_STORED_CENTRES, "segment_sizes": SEGMENT_SIZES},
    ),
}


class FileStreamSimulator:
    """Simulate a file stream by splitting a source table round-robin into files that land one at a time."""

    def __init__(self, spark, source: str, table: str, folder: Path):
        self.spark = spark
        self.table = table
        self.output = str(folder / "output")
        self.landing = folder / "landing"
        self.landing.mkdir()
        arrow_table = pq.read_table(f"{source}/{table}.parquet")
        self.files = [
            arrow_table.take(np.arange(index, arrow_table.num_rows, N_FILES))
            for index in range(N_FILES)
        ]

    def land(self, *file_indices: int) -> None:
        for index in file_indices:
            pq.write_table(self.files[index], self.landing / f"{index}.parquet")

    def run(self, job, **options) -> None:
        stream = read_parquet_stream(
            self.spark, str(self.landing), self.table, files_per_batch=1
        )
        job(stream, output=self.output, **options).awaitTermination()

    def stored(self, name: str):
        if name == "latest_predictions":
            return latest_predictions_table(self.spark, self.output).read()
        return read_table(self.spark, f"{self.output}/{name}").drop("p_value")


def fail_after_next_write(monkeypatch, run_job) -> None:
    """Fail a job after it writes a batch to its first table, before the batch is committed to the checkpoint."""
    original_write = StoredTable._write

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_write", write_then_fail)
        run_job()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample", "degenerate", "empty"])
def test_streaming_output_matches_batch_query(spark, request, tmp_path, job, tables):
    source = request.getfixturevalue(tables)
    table, reads_source, expected = JOBS[job]
    simulator = FileStreamSimulator(spark, source, table, tmp_path)
    simulator.land(2, 0, 1)
    simulator.run(job, **({"source": source} if reads_source else {}))
    for name, sql in expected.items():
        assert_same_table(simulator.stored(name), run_sql(sql, source))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_failed_job_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, job
):
    table, reads_source, expected = JOBS[job]
    options = {"source": awkward} if reads_source else {}
    simulator = FileStreamSimulator(spark, awkward, table, tmp_path)
    simulator.land(0)
    simulator.run(job, **options)
    simulator.land(1, 2)
    fail_after_next_write(monkeypatch, lambda: simulator.run(job, **options))
    simulator.run(job, **options)
    for name, sql in expected.items():
        assert_same_table(simulator.stored(name), run_sql(sql, awkward))


def test_jobs_can_share_output_directory(spark, sample, tmp_path):
    simulator = FileStreamSimulator(spark, sample, PREDICTIONS, tmp_path)
    simulator.land(0, 1, 2)
    for job in (enrich_predictions, flag_error_outliers):
        simulator.run(job, source=sample)
    assert_same_table(
        simulator.stored("enriched_predictions"),
        run_sql(final_tables_sql.ENRICHED_PREDICTIONS, sample),
    )
    assert_same_table(
        simulator.stored("error_outliers"),
        run_sql(final_tables_sql.ERROR_OUTLIERS, sample),
    )


def test_existing_output_without_checkpoint_is_rejected(spark, sample, tmp_path):
    simulator = FileStreamSimulator(spark, sample, CUSTOMERS, tmp_path)
    simulator.land(0)
    simulator.run(segment_arrivals)
    simulator.output = str(
        shutil.copytree(
            simulator.output,
            tmp_path / "restored",
            ignore=shutil.ignore_patterns("_progress"),
        )
    )
    with pytest.raises(RuntimeError, match="progress"):
        simulator.run(segment_arrivals)


def test_restart_reuses_stored_outlier_bounds(spark, awkward, tmp_path):
    simulator = FileStreamSimulator(spark, awkward, PREDICTIONS, tmp_path)
    simulator.land(0)
    simulator.run(flag_error_outliers, source=awkward)
    simulator.land(1, 2)
    simulator.run(flag_error_outliers, source=str(tmp_path / "gone"), fence_factor=99.0)
    assert_same_table(
        simulator.stored("error_outliers"),
        run_sql(final_tables_sql.ERROR_OUTLIERS, awkward),
    )


@pytest.mark.parametrize(
    "tables, decay",
    [("sample", 1.0), ("sample", 0.5), ("sample", 0.0), ("awkward", 1.0)],
)
def test_updated_centres_are_decay_weighted_means_of_assigned_points(
    spark, request, tmp_path, monkeypatch, tables, decay
):
    simulator = FileStreamSimulator(
        spark, request.getfixturevalue(tables), CUSTOMERS, tmp_path
    )
    initial_centres = np.array(DEFAULT_SEGMENT_MODEL.centres)
    centres = initial_centres.copy()
    weights = np.zeros(len(initial_centres))
    batches = [
        get_complete_points(arrow_table.to_pandas(), DEFAULT_SEGMENT_MODEL.features)
        for arrow_table in simulator.files
    ]
    for batch_id, points in enumerate(batches):
        simulator.land(batch_id)
        if batch_id == 1:
            fail_after_next_write(
                monkeypatch, lambda: simulator.run(adapt_centres, decay=decay)
            )
        simulator.run(adapt_centres, decay=decay)
        cluster_ids, _ = find_nearest_centres(points, centres)
        for j in range(len(initial_centres)):
            decayed_weight = weights[j] * decay
            cluster_points = points[cluster_ids == j]
            weights[j] = decayed_weight + len(cluster_points)
            centres[j] = (
                centres[j] * decayed_weight + cluster_points.sum(axis=0)
            ) / weights[j]
    result = simulator.stored("adapted_centres").toPandas().sort_values("cluster_id")
    all_points = np.vstack(batches)
    np.testing.assert_allclose(result.filter(like="centre_"), centres)
    np.testing.assert_allclose(result.weight, weights)
    assert result.n_points.sum() == len(all_points)
    assert (
        find_nearest_centres(all_points, centres)[1].sum()
        < find_nearest_centres(all_points, initial_centres)[1].sum()
    )

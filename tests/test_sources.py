"""Tests for readers, writers, caches and versioned tables."""

import csv
import random
import uuid
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from prepwright.operators import joins
from prepwright.operators.columns import normalise_names
from prepwright.operators.joins import latest_per_key
from prepwright.operators.upserts import LatestRowsTable
from prepwright.plans import (
    cleaning,
    csv_exchange,
    customers,
    extract,
    property_features,
)
from prepwright.plans.customers_sql import ALL_CUSTOMERS, CUSTOMER_SUMMARY
from prepwright.plans.extract_sql import PROPERTY_EXTRACT
from prepwright.sources import stored
from prepwright.sources.catalog import CUSTOMERS, PREDICTIONS, load
from prepwright.sources.csv_files import read_csv, scan_csv, write_csv
from prepwright.sources.database import Database
from prepwright.sources.folders import HadoopPath
from prepwright.sources.scratch import (
    checkpoint_to_parquet,
    create_local_df,
    get_checkpoint_dir,
)
from prepwright.sources.stored import StoredTable, read_or_build_table, read_table
from prepwright.sources.text_lines import read_lines
from tests.comparing import assert_same_table, run_sql
from tests.made_up_tables import CUSTOMER_HEADER, EDGE_CASE_STRINGS
from tests.watching import get_physical_plan, count_rows_per_task


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def database(spark, tmp_path):
    """Return an empty in-memory Derby database embedded in the Spark JVM; no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", readers=5)


def write_jdbc_table(database, df, table_name):
    df.toDF(*(name.upper() for name in df.columns)).write.jdbc(database.url, table_name)


def test_load_rejects_missing_columns_and_casts_types(spark, sample, tmp_path):
    df = load(spark, sample, CUSTOMERS)
    df.drop("age").write.parquet(f"{tmp_path}/short/{CUSTOMERS}.parquet")
    df.withColumn("age", F.col("age").cast("bigint")).write.parquet(
        f"{tmp_path}/wide/{CUSTOMERS}.parquet"
    )
    with pytest.raises(ValueError, match="age"):
        load(spark, f"{tmp_path}/short", CUSTOMERS)
    assert_same_table(load(spark, f"{tmp_path}/wide", CUSTOMERS), df)


def test_job_accepts_jdbc_source(spark, any_source, database):
    write_jdbc_table(database, load(spark, any_source, CUSTOMERS), CUSTOMERS)
    assert_same_table(
        customers.customer_acquire(spark, database), run_sql(ALL_CUSTOMERS, any_source)
    )


def test_partitioned_jdbc_read_returns_each_row_once_with_sparse_and_null_keys(
    spark, database
):
    keys = [None, None, -(2**63), -5, 0, 1, 1, 2, 10**12, 2**63 - 1]
    df = create_local_df(
        spark, [(key, row_id) for row_id, key in enumerate(keys)], "k bigint, id int"
    )
    write_jdbc_table(database, df, "items")
    result = database.query(
        spark, "SELECT k, id FROM items WHERE id <> 4", split_on="k"
    )
    assert result.rdd.getNumPartitions() == 5
    assert_same_table(result, df.filter("id <> 4"))


@pytest.mark.parametrize(
    "key, split_on",
    [
        ("bigint(exp(id / 140))", "k"),
        ("IF(id < 5990, id, id * 1000000000000)", "k"),
        ("pow(id - 3000, 9) / 7", "k"),
        ("CAST(1000 / (id + 1) AS DECIMAL(20, 9))", "k"),
        ("timestamp_millis(id * id * id)", "k"),
        ("DATE '2017-01-01' + IF(id % 3 = 0, 40, int(sqrt(id)))", "k, id"),
        ("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END", "k, gappy, id"),
    ],
)
def test_jdbc_partitions_are_balanced_on_skewed_key(spark, database, key, split_on):
    df = spark.range(6_000).selectExpr(
        f"{key} AS k", "IF(id % 5 = 0, id, NULL) AS gappy", "id"
    )
    write_jdbc_table(database, df, "items")
    result = database.query(spark, "SELECT * FROM items", split_on)
    assert_same_table(result, df)
    assert max(count_rows_per_task(result)) <= 1.5 * 6_000 / database.readers


def test_rows_inserted_after_computing_partition_bounds_are_read_once(spark, database):
    initial_df = spark.range(300).selectExpr(
        "nullif(IF(id < 200, 50, id), -1) AS k", "nullif(id, -1) AS id"
    )
    late_df = create_local_df(
        spark,
        [(k, n) for k in (None, -9, 50, 60, 999) for n in (None, -9, 70, 999)],
        "k long, id long",
    )
    write_jdbc_table(database, initial_df, "items")
    result = database.query(spark, "SELECT * FROM items", "k, id")
    late_df.toDF("K", "ID").write.jdbc(database.url, "items", mode="append")
    assert_same_table(result, initial_df.union(late_df))


def test_jdbc_load_pushes_down_filters_and_prunes_columns(spark, sample, database):
    write_jdbc_table(database, load(spark, sample, CUSTOMERS), CUSTOMERS)
    plans = []

    def filter_and_select(df):
        filtered_df = df.filter("age > 40").select("customer_id")
        plans.append(get_physical_plan(filtered_df))
        return filtered_df

    assert_same_table(
        load(spark, database, CUSTOMERS, filter_and_select),
        load(spark, sample, CUSTOMERS, filter_and_select),
    )
    assert "GreaterThan(AGE,40)" in plans[0] and "GENDER" not in plans[0]


def test_job_accepts_csv_source(spark, sample, tmp_path):
    write_csv(
        load(spark, sample, CUSTOMERS).repartition(2), f"{tmp_path}/{CUSTOMERS}.csv"
    )
    assert_same_table(
        customers.customer_summary(spark, str(tmp_path)),
        run_sql(CUSTOMER_SUMMARY, sample),
    )


def test_database_repr_hides_credentials():
    # The URL and passwords are dummy test values.
    assert "secret" not in repr(
        Database("jdbc:mysql://db.invalid/x?password=secret", {"password": "secret"})
    )


def test_csv_round_trip_preserves_strings_and_precision(spark, tmp_path):
    rng = random.Random(3)
    random_strings = (
        "".join(rng.choices("a ,\"\\\r\n\t#'é\0", k=rng.randrange(7)))
        for _ in range(3000)
    )
    texts = [None, *EDGE_CASE_STRINGS, *random_strings]
    timestamp = datetime(2020, 2, 29, 1, 2, 3, 456789)
    numbers = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    rows = [
        (
            text,
            rng.choice(texts),
            rng.choice(numbers),
            timestamp.date(),
            timestamp,
            text,
        )
        for text in texts
    ]
    schema = "a string, b string, x double, day date, at timestamp_ntz, z string"
    df = create_local_df(spark, [*rows, (None,) * 6], schema)
    write_csv(df, f"{tmp_path}/csv")
    reloaded_df = read_csv(spark, f"{tmp_path}/csv", schema)
    assert sorted(reloaded_df.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_write_csv_rejects_rows_that_would_be_blank_lines(spark, tmp_path):
    with pytest.raises(ValueError, match="blank line"):
        write_csv(
            create_local_df(spark, zip(["a", None]), "word string"), f"{tmp_path}/csv"
        )


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,x\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_scan_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Item.Id,Petal.Width,Note\n1,0.5,"a, ""b""\nc"\n2,NA,\n3,,x\n4,NULL,NaN\n'
    )
    df = normalise_names(scan_csv(spark, str(tmp_path)))
    assert df.dtypes == [
        ("item_id", "bigint"),
        ("petal_width", "double"),
        ("note", "string"),
    ]
    rows = sorted(map(tuple, df.collect()))
    assert rows == [
        (1, 0.5, 'a, "b"\nc'),
        (2, None, None),
        (3, None, "x"),
        (4, None, None),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.txt": [f"line {n}" if n % 7 else "" for n in range(5000)],
        "short.txt": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    actual = [
        (Path(name).name, line_no, line)
        for name, line_no, line in read_lines(session, str(tmp_path)).collect()
    ]
    assert sorted(actual) == [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    ]


def test_malformed_quotes_do_not_affect_other_lines(spark, tmp_path):
    # Synthetic input with deliberately malformed lines.
    lines = [
        CUSTOMER_HEADER,
        '1,"open,2,3',
        "2,Male,3,4,5",
        '3,a"b,"4"5,6,7',
        "4,Female,5,6,7",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    csv_exchange.customer_csv_load(
        spark, "", files=f"{tmp_path}/in.csv", output=str(tmp_path)
    )
    accepted_df = read_table(spark, f"{tmp_path}/accepted_customers").drop("file_name")
    rejected_df = read_table(spark, f"{tmp_path}/rejected_customers").drop("file_name")
    assert sorted(map(tuple, accepted_df.collect())) == [
        (3, 2, "Male", 3, 4, 5),
        (5, 4, "Female", 5, 6, 7),
    ]
    assert sorted(map(tuple, rejected_df.collect())) == [(2, lines[1]), (4, lines[3])]


def test_versioned_table_append_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.append(spark.range(0, 2), 0)
    table.append(spark.range(2, 3), 1)
    StoredTable(spark, str(tmp_path)).append(spark.range(2, 3), 1)
    assert ids(read_table(spark, str(tmp_path))) == [0, 1, 2]
    table.replace(table.read().filter("id > 0"), "clean-up")
    table.append(spark.range(0, 2), 0)
    assert ids(read_table(spark, str(tmp_path))) == [1, 2]
    with pytest.raises(ValueError, match="batch name"):
        table.append(spark.range(1), "../elsewhere")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(9).selectExpr(
            "IF(id < 8, id, raise_error('on purpose')) AS id"
        )
        StoredTable(spark, str(tmp_path)).replace(failing_df, 7)
    assert ids(read_table(spark, str(tmp_path))) == [0, 1]
    StoredTable(spark, str(tmp_path)).replace(spark.range(3), 7)
    assert ids(read_table(spark, str(tmp_path))) == [0, 1, 2]


def test_opening_table_with_many_batches_needs_one_existence_check(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(500):
        (tmp_path / f"v{batch_id + 1:06d}.added.{batch_id}").mkdir()
        (tmp_path / f"v{batch_id + 1:06d}.added.{batch_id}" / "_SUCCESS").touch()
    calls, original_has = [], HadoopPath.has
    monkeypatch.setattr(
        HadoopPath,
        "has",
        lambda path, name: calls.append(name) or original_has(path, name),
    )
    table = StoredTable(spark, str(tmp_path))
    assert (
        table.has_batch(0),
        table.has_batch(499),
        table.has_batch(500),
        len(calls),
    ) == (True, True, False, 1)


def test_appended_batches_are_consolidated_into_fewer_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "BATCHES_PER_FOLDER", 3)
    for batch_id in (0, 1, 2, 3, 1, 4, 5, 6):
        if batch_id == 4:
            (tmp_path / "v000005.added.4").mkdir()
        StoredTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    table = StoredTable(spark, str(tmp_path))
    assert (ids(table.read()), len(table.paths())) == (list(range(7)), 3)


def test_incomplete_cache_is_rebuilt(spark, tmp_path):
    (tmp_path / "v000001").mkdir()
    (tmp_path / "v000001" / "part-0.csv").write_text("id\n99\n")
    assert ids(
        read_or_build_table(
            StoredTable(spark, str(tmp_path), "csv", "id bigint"),
            lambda: spark.range(3),
        )
    ) == [0, 1, 2]


@pytest.mark.parametrize(
    "job",
    [extract.property_extract, customers.customer_acquire, cleaning.property_wrangle],
)
def test_cache_hit_does_not_read_source(spark, awkward, tmp_path, job):
    expected_df = job(spark, awkward, cache=str(tmp_path))
    assert_same_table(
        job(spark, f"{tmp_path}/no-such-source", cache=str(tmp_path)), expected_df
    )


def test_csv_export_overwrites_previous_export(spark, sample, degenerate, tmp_path):
    csv_exchange.property_csv_export(spark, sample, output=str(tmp_path))
    latest_df = csv_exchange.property_csv_export(
        spark, degenerate, output=str(tmp_path)
    )
    assert ids(latest_df) == [1, 2, 3]
    assert {path.read_text().split("\n")[0] for path in tmp_path.rglob("*.csv")} == {
        ",".join(latest_df.columns)
    }
    assert (
        spark.read.csv(
            f"{tmp_path}/properties_csv", header=True, multiLine=True
        ).count()
        == 3
    )
    files = (
        path.read_text().splitlines(True)
        for path in (tmp_path / "properties_csv").rglob("*.csv")
    )
    assert sorted(row["id"] for lines in files for row in csv.DictReader(lines)) == [
        "1",
        "2",
        "3",
    ]


def test_csv_manifest_lists_current_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "csv")
    for n_rows in (9, 3):
        table.replace(spark.range(n_rows))
    files = (
        (tmp_path / name).read_text().splitlines()
        for name in (tmp_path / "_manifest.txt").read_text().split()
    )
    assert sorted(row["id"] for lines in files for row in csv.DictReader(lines)) == [
        "0",
        "1",
        "2",
    ]


def test_pruning_and_encoding_jobs_write_output_tables(spark, awkward, tmp_path):
    report = (
        cleaning.drop_sparse_columns(spark, awkward, output=str(tmp_path))
        .orderBy("column_no")
        .collect()
    )
    dense_df = read_table(spark, f"{tmp_path}/dense_properties")
    assert (dense_df.count(), dense_df.columns) == (
        600,
        [row.column_name for row in report if row.is_kept],
    )

    missing_counts_df = cleaning.property_wrangle(spark, awkward, output=str(tmp_path))
    homes_df = read_table(spark, f"{tmp_path}/homes")
    assert (ids(homes_df), len(homes_df.columns)) == (
        ids(missing_counts_df),
        missing_counts_df.first().n_columns + 2,
    )

    property_features.one_hot_encode(spark, awkward, output=str(tmp_path))
    levels = [
        "SINGLE FAMILY RESIDENTIAL",
        "Single Family Residential_2",
        "Single Family Residential ",
        "b.`c`, 60 °C",
    ]
    indicators = read_table(spark, f"{tmp_path}/heating_indicators").dtypes[2:]
    assert indicators == [(f"heatingorsystemdesc_{level}", "int") for level in levels]


def test_out_of_order_and_replayed_batches_match_full_extract(
    spark, any_source, tmp_path
):
    predictions = pq.read_table(f"{any_source}/{PREDICTIONS}.parquet").sort_by(
        [("transactiondate", "descending")]
    )
    for batch_id, indices in enumerate(
        np.array_split(np.arange(predictions.num_rows), 4)
    ):
        (tmp_path / f"delivery{batch_id}").mkdir()
        pq.write_table(
            predictions.take(indices),
            tmp_path / f"delivery{batch_id}" / f"{PREDICTIONS}.parquet",
        )
    for batch_id in (2, 0, 0, 3, 1, 2):
        batch_dir = f"{tmp_path}/delivery{batch_id}"
        result = extract.refresh_extract(
            spark,
            any_source,
            delivery=batch_dir,
            batch=str(batch_id),
            output=str(tmp_path),
        )
    assert_same_table(result, run_sql(PROPERTY_EXTRACT, any_source))


def test_incremental_extract_recovers_from_partial_write(spark, awkward, tmp_path):
    predictions_df = load(spark, awkward, PREDICTIONS).withColumn(
        "part", F.expr("pmod(hash(logerror), 2)")
    )
    extract.IncrementalExtract(spark, awkward, str(tmp_path)).merge(
        predictions_df.filter("part = 0"), "first"
    )
    uncommitted_dir = tmp_path / "refreshed_extract" / "v000002.added.second"
    uncommitted_dir.mkdir()
    # Simulate a Parquet file truncated by an interrupted write.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    resumed = extract.IncrementalExtract(spark, awkward, str(tmp_path))
    resumed.merge(predictions_df.filter("part = 0"), "first")
    resumed.merge(predictions_df.filter("part = 1"), "second")
    assert_same_table(resumed.read(), run_sql(PROPERTY_EXTRACT, awkward))


def test_upsert_defers_compaction_until_deltas_accumulate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)

    def make_batch(n_rows, day):
        return (
            spark.range(n_rows)
            .selectExpr("id", f"{day} AS day", f"xxhash64(id, {day}) AS payload")
            .coalesce(1)
        )

    batches = [
        make_batch(20_000, 5),
        make_batch(10, 6),
        make_batch(20, 5),
        make_batch(15_000, 4),
        make_batch(1, 6),
    ]
    table = LatestRowsTable(StoredTable(spark, str(tmp_path)), ["id"], "day")
    path_counts = []
    combined_df = batches[0].limit(0)
    for batch_id, batch_df in enumerate(batches):
        table.upsert(batch_df, batch_id)
        combined_df = combined_df.union(batch_df)
        path_counts.append(len(table.table.paths()))
        assert_same_table(table.read(), latest_per_key(combined_df, ["id"], "day"))
        assert ("hashpartitioning" in get_physical_plan(table.read())) == (
            batch_id == 3
        )
    assert path_counts == [1, 2, 3, 4, 1]


def test_checkpoints_use_configured_directory(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_checkpoint_dir(spark) in path
        for path in checkpoint_to_parquet(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

"""Check that later runs join a stored bucketed table without shuffling it and read only the files they need."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from prepwright.operators.keyed_tables import KeyedTable, compute_key_ranges
from prepwright.operators.upserts import LatestRowsTable
from prepwright.plans import extract
from prepwright.plans.extract_sql import PROPERTY_EXTRACT
from prepwright.sources.bucketed import BucketedTable
from prepwright.sources.catalog import LOOKUPS, PREDICTIONS, load
from prepwright.sources.scratch import create_local_df
from tests.comparing import assert_same_table, run_sql
from tests.watching import get_physical_plan, count_scanned_rows, get_shuffled_columns


def corrupt_unmatched_files(folder, column, values):
    """Corrupt each Parquet file with none of `values` in `column`, and return the number of intact files."""
    files = list(Path(folder).rglob("*.parquet"))
    unmatched_files = [
        path
        for path in files
        if not set(values) & set(pq.read_table(path)[column].to_pylist())
    ]
    for path in unmatched_files:
        # Corrupted on purpose, so that a job that opens the file fails.
        path.write_bytes(b"not Parquet")
    return len(files) - len(unmatched_files)


def make_new_session(as_if_large):
    session = as_if_large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    return session


def test_join_in_new_session_prunes_unmatched_buckets(as_if_large, tmp_path):
    join_keys = ["k", "day name"]
    exprs = ("id % 500 AS k", "string(id % 3) AS `day name`", "id AS y")
    BucketedTable(as_if_large, str(tmp_path), join_keys, 32).replace(
        as_if_large.range(3000).selectExpr(*exprs)
    )
    assert corrupt_unmatched_files(tmp_path, "y", [7, 8]) <= 2
    session = make_new_session(as_if_large)
    batch_df = session.range(7, 9).selectExpr(*exprs[:2], "id AS x")
    keyed_table = KeyedTable.stored(
        BucketedTable(session, str(tmp_path), join_keys), pytest.fail
    )
    joined_df = keyed_table.join(batch_df)
    assert get_shuffled_columns(joined_df) == [{"k", "name", "x"}]
    assert_same_table(
        joined_df, batch_df.join(session.range(3000).selectExpr(*exprs), join_keys)
    )
    assert keyed_table.join(batch_df.filter("x < 0")).isEmpty()
    assert not session.catalog.listTables()


def test_join_skips_parquet_pages_when_batch_matches_every_file(as_if_large, tmp_path):
    session = make_new_session(as_if_large)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("parquet.page.row.count.limit", "500")
    df = session.range(-100_000, 100_000).selectExpr("id AS k", "id * 2 AS y")
    keyed_table = KeyedTable.stored(
        BucketedTable(session, str(tmp_path), ["k"], 4), lambda: df
    )
    batch_df = session.range(3000).selectExpr(
        "nullif(id % 3 * 70000 + id DIV 3 - 90000, -89999) AS k", "id AS x"
    )
    joined_df = keyed_table.join(batch_df)
    assert get_shuffled_columns(joined_df) == [{"k", "x"}]
    assert 2999 <= count_scanned_rows(joined_df) <= 3 * 4 * 2 * 500
    assert_same_table(joined_df, batch_df.join(df, "k"))


@pytest.mark.parametrize(
    "values, spans",
    [
        ([None], []),
        ([7, 7, None], [(7, 7)]),
        ([-50, -48, 0, 1, 9, 400, 403], [(-50, -48), (0, 9), (400, 403)]),
        (
            [-(2**63), -1, 1, 2**63 - 1],
            [(-(2**63), -(2**63)), (-1, 1), (2**63 - 1, 2**63 - 1)],
        ),
    ],
)
def test_key_ranges_exclude_largest_gaps_and_cover_all_keys(spark, values, spans):
    keys_df = create_local_df(spark, zip(values), "`a.k` bigint")
    assert compute_key_ranges(keys_df, "a.k", max_spans=3) == spans
    df = keys_df.toDF("k").distinct().selectExpr("k", "string(k) AS y")
    assert_same_table(
        KeyedTable.of(df, ["k"]).join(keys_df.toDF("k")),
        keys_df.toDF("k").join(df, "k"),
    )


def test_bucketed_join_on_string_key_matches_plain_join(spark):
    df = spark.range(200).selectExpr("string(id) AS k", "id AS y")
    batch_df = spark.range(190, 210).selectExpr("string(id) AS k")
    assert_same_table(KeyedTable.of(df, ["k"]).join(batch_df), batch_df.join(df, "k"))


def test_stored_table_rebuilds_on_request_and_rejects_different_bucket_key(
    spark, tmp_path
):
    def open_table(n_rows, **options):
        return KeyedTable.stored(
            BucketedTable(spark, str(tmp_path), ["id"]),
            lambda: spark.range(n_rows),
            **options,
        )

    assert [
        table.rows.count()
        for table in (
            open_table(0),
            open_table(5),
            open_table(7, rebuild=True),
            open_table(9),
        )
    ] == [0, 0, 7, 7]
    with pytest.raises(ValueError, match="bucketed by"):
        BucketedTable(spark, str(tmp_path), ["other"]).read()


def test_incremental_refresh_avoids_full_scan_and_shuffle_of_properties(
    as_if_large, sample, tmp_path, monkeypatch
):
    expected = run_sql(PROPERTY_EXTRACT, sample)
    predictions_df = load(as_if_large, sample, PREDICTIONS)
    parcel_id = min(expected["parcelid"].to_pylist())
    output_dir = str(tmp_path / "output")
    extract.IncrementalExtract(as_if_large, sample, output_dir).merge(
        predictions_df.filter(f"parcelid != {parcel_id}"), "history"
    )
    predictions_df.filter(f"parcelid = {parcel_id}").write.parquet(
        f"{tmp_path}/{PREDICTIONS}.parquet"
    )
    for name in LOOKUPS:
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")
    assert (
        corrupt_unmatched_files(
            f"{output_dir}/homes_by_parcel", "parcelid", [parcel_id]
        )
        == 1
    )

    upserted_dfs, upsert = [], LatestRowsTable.upsert
    monkeypatch.setattr(
        LatestRowsTable,
        "upsert",
        lambda *args: upserted_dfs.append(args[1]) or upsert(*args),
    )
    folder = str(tmp_path)
    result_df = extract.refresh_extract(
        make_new_session(as_if_large),
        folder,
        delivery=folder,
        batch="new",
        output=output_dir,
    )
    assert_same_table(result_df, expected)
    assert not any(
        "latitude" in columns for columns in get_shuffled_columns(upserted_dfs[0])
    )
    assert len(
        re.findall(
            r"^\(\d+\) BroadcastExchange",
            get_physical_plan(upserted_dfs[0]),
            re.MULTILINE,
        )
    ) == len(LOOKUPS)

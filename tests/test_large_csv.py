"""Parallel reads and writes of a single CSV file return the same records regardless of input split boundaries."""

import csv
import io
import random

import pandas as pd
import pytest

from prepwright.plans import extract
from prepwright.plans.extract_sql import NUMBERED_EXTRACT
from prepwright.sources import csv_exports
from prepwright.sources.csv_exports import export_csv, write_csv_file
from prepwright.sources.csv_files import read_csv_file, scan_csv
from prepwright.sources.csv_records import IrregularQuotingError, read_records
from prepwright.sources.folders import HadoopPath
from prepwright.sources.scratch import create_local_df
from tests.comparing import assert_same_table, run_sql
from tests.made_up_tables import EDGE_CASE_STRINGS
from tests.watching import count_rows_per_task, get_shuffled_columns

SCHEMA = "id bigint, a string, b string"


def session_with_split_size(spark, n_bytes, lines_per_batch=10_000):
    """Create a session that reads files in input splits of about `n_bytes` bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(n_bytes))
    session.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", str(lines_per_batch)
    )
    return session


def make_adversarial_rows(n_rows):
    """Generate synthetic rows, including fields that look like CSV records and one that spans several splits."""
    rng = random.Random(n_rows)
    random_strings = (
        "".join(rng.choices('a ,""\\\r\n\né#', k=rng.randrange(9))) for _ in range(300)
    )
    texts = [*EDGE_CASE_STRINGS[:-1], *random_strings, '\n7,"x","y"\r\n8,,\n']
    rows = [(i, rng.choice(texts), rng.choice(texts)) for i in range(n_rows)]
    rows[n_rows // 2] = (n_rows // 2, "1,not,a record\n\n" * (n_rows // 2), "")
    return rows


def to_csv_bytes(rows, line_end, quoting=csv.QUOTE_STRINGS):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
        [("id", "a", "b"), *rows]
    )
    return buffer.getvalue().encode()


@pytest.mark.parametrize(
    "line_end, n_bytes, lines_per_batch",
    [("\n", 10**8, 10_000), ("\n", 1_499, 7), ("\r\n", 2_048, 10_000)],
)
def test_records_are_independent_of_split_size(
    spark, tmp_path, line_end, n_bytes, lines_per_batch
):
    rows = [*make_adversarial_rows(800), (None, None, None), (9, None, "")]
    (tmp_path / "one.csv").write_bytes(
        b"\xef\xbb\xbf" + to_csv_bytes(rows, line_end).removesuffix(line_end.encode())
    )
    result = read_csv_file(
        session_with_split_size(spark, n_bytes, lines_per_batch),
        f"{tmp_path}/one.csv",
        SCHEMA,
    )
    assert sorted(map(tuple, result.collect())) == [
        (i, *row) for i, row in enumerate(rows)
    ]


def test_parser_line_separator_is_preserved_in_fields(spark, tmp_path):
    rows = [
        (0, "x", "a\uffffb"),
        (1, "\uffff", "two\nlines"),
        (2, "\n\uffff,", "\uffff"),
    ]
    (tmp_path / "one.csv").write_bytes(to_csv_bytes(rows, "\n", csv.QUOTE_MINIMAL))
    assert (
        sorted(
            row[1:]
            for row in read_csv_file(spark, f"{tmp_path}/one.csv", SCHEMA).collect()
        )
        == rows
    )


def test_split_can_start_at_any_byte_offset(spark, tmp_path):
    records = ["h", '"a\r\n""\n",é', '""', '"\n\n"', "x"]
    (tmp_path / "one.csv").write_bytes(
        "{}\r\n\r\n{}\n\n{}\r\n{}\r\n{}\n\n".format(*records).encode()
    )
    result = read_records(session_with_split_size(spark, 1), str(tmp_path)).select(
        "record_no", "record"
    )
    assert sorted(map(tuple, result.collect())) == list(enumerate(records))


def test_parallel_scan_matches_unsplit_scan(spark, tmp_path):
    for name, n_rows in (("a", 500), ("b", 301)):
        rows = [
            (row_id, a.replace("\r", ""), b.replace("\r", ""))
            for row_id, a, b in make_adversarial_rows(n_rows)
        ]
        (tmp_path / f"{name}.csv").write_bytes(
            to_csv_bytes([*rows, (1, "short"), (2, "too", "long", "row")], "\n")
        )
    result = scan_csv(session_with_split_size(spark, 3_000), str(tmp_path))
    assert_same_table(result, scan_csv(spark, str(tmp_path)))
    assert (
        result.dtypes[0] == ("id", "bigint") and max(count_rows_per_task(result)) < 200
    )


def test_read_avoids_shuffle_when_splits_start_at_record_boundaries(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        to_csv_bytes([(i, 'a "b", c', "") for i in range(500)], "\n")
    )
    result = read_csv_file(
        session_with_split_size(spark, 3_000), f"{tmp_path}/one.csv", SCHEMA
    )
    assert not get_shuffled_columns(result) and len(count_rows_per_task(result)) > 3


# These synthetic files are intentionally malformed CSV.
@pytest.mark.parametrize(
    "odd_line", ['7,""5 pipe\n', '7,"5" pipe\n', "7,a\r8,b\n", '7,"never closed\n']
)
def test_read_records_raises_on_irregular_quoting(spark, tmp_path, odd_line):
    (tmp_path / "one.csv").write_bytes(
        ("id,a\n" + '1,"x\ny"\n' * 20 + odd_line + "2,z\n" * 40).encode()
    )
    with pytest.raises(IrregularQuotingError):
        read_records(session_with_split_size(spark, 100), str(tmp_path))


def test_scan_splits_file_with_stray_quotes(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,a\n" + '1,5" pipe\n' * 50)
    result = scan_csv(session_with_split_size(spark, 100), str(tmp_path))
    assert list(map(tuple, result.collect())) == [(1, '5" pipe')] * 50
    assert max(count_rows_per_task(result)) <= 11


@pytest.mark.parametrize("n_bytes, lines_per_batch", [(2_999, 5), (8_000, 10_000)])
def test_scan_splits_file_with_text_after_closing_quotes(
    spark, tmp_path, n_bytes, lines_per_batch
):
    rng = random.Random(n_bytes)

    # These synthetic fields intentionally violate CSV quoting rules.
    def make_field():
        inner = "".join(
            rng.choices(['""', ",", "\n", "\r", " ", "a"], k=rng.randrange(6))
        )
        suffix = rng.choice("b \t") + "".join(
            rng.choices(['"', " ", "b", "\rb"], k=rng.randrange(4))
        )
        return rng.choice([f'"{inner}"', f'"{inner}"{suffix}', suffix])

    records = (f"{i},{make_field()},{make_field()}\n" for i in range(4_000))
    (tmp_path / "one.csv").write_bytes("".join(["id,a,b\n", *records]).encode())
    result = scan_csv(
        session_with_split_size(spark, n_bytes, lines_per_batch), str(tmp_path)
    )
    assert_same_table(result, scan_csv(spark, str(tmp_path)))
    assert (
        sum(rows_per_task := count_rows_per_task(result)) == 4_000
        and max(rows_per_task) < 600
    )


# Synthetic files: one uses CR-only line endings, and the other is truncated inside a quoted field.
@pytest.mark.parametrize(
    "content", ["id,a\r" + "1,x\r" * 50, "id,a\n" + "1,x\n" * 49 + '2,"cut\noff']
)
def test_scan_falls_back_to_single_task_for_unsplittable_file(spark, tmp_path, content):
    (tmp_path / "one.csv").write_bytes(content.encode())
    result = scan_csv(session_with_split_size(spark, 100), str(tmp_path))
    assert_same_table(result, scan_csv(spark, str(tmp_path)))
    assert count_rows_per_task(result) == [50]


@pytest.mark.parametrize("n_bytes", [10**8, 300])
def test_scan_preserves_quoted_crlf_regardless_of_split_size(spark, tmp_path, n_bytes):
    rows = [(i, "two\r\nlines", "one\nmore") for i in range(60)]
    (tmp_path / "one.csv").write_bytes(to_csv_bytes(rows, "\r\n"))
    assert (
        sorted(
            map(
                tuple,
                scan_csv(
                    session_with_split_size(spark, n_bytes), str(tmp_path)
                ).collect(),
            )
        )
        == rows
    )


@pytest.mark.parametrize(
    "n_bytes, lines_per_batch", [(10**8, 10_000), (701, 3), (190, 10_000)]
)
def test_quotes_in_unquoted_fields_are_literal_in_multiline_csv(
    spark, tmp_path, n_bytes, lines_per_batch
):
    rng = random.Random(n_bytes)

    def make_field():
        if rng.random() < 0.4:
            return rng.choice("5 ") + "".join(rng.choices('"" a', k=rng.randrange(5)))
        return (
            '"'
            + "".join(rng.choices(['""', ",", "\n", "\n", "a"], k=rng.randint(1, 9)))
            + '"'
        )

    content = "id,a,b\n" + "".join(
        f"{row_id},{make_field()},{make_field()}\n" for row_id in range(500)
    )
    (tmp_path / "one.csv").write_text(content)
    _, *expected = csv.reader(io.StringIO(content))
    session = session_with_split_size(spark, n_bytes, lines_per_batch)
    result = read_csv_file(session, f"{tmp_path}/one.csv", SCHEMA)
    assert sorted(map(tuple, result.collect())) == [
        (int(row_id), int(row_id), a, b) for row_id, a, b in expected
    ]
    assert_same_table(scan_csv(session, str(tmp_path)), scan_csv(spark, str(tmp_path)))


def test_scan_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n" + "1,2\n" * 50)
    (tmp_path / "b.csv").write_text("y,x\n" + "1,2\n" * 50)
    with pytest.raises(Exception, match="A CSV header is"):
        scan_csv(session_with_split_size(spark, 100), str(tmp_path))


@pytest.mark.parametrize(
    "record, error", [("2.5,a,b", "Not a value of type bigint"), ("2,a", "MALFORMED")]
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, record, error):
    (tmp_path / "one.csv").write_text(f"id,a,b\n1,a,b\n{record}\n")
    with pytest.raises(Exception, match=error):
        read_csv_file(spark, f"{tmp_path}/one.csv", SCHEMA).collect()


def test_splits_are_stable_when_max_partition_bytes_changes(spark, tmp_path):
    rows = make_adversarial_rows(40)
    (tmp_path / "one.csv").write_bytes(to_csv_bytes(rows, "\n"))
    session = session_with_split_size(spark, 500)
    result = read_csv_file(session, f"{tmp_path}/one.csv", SCHEMA)
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert sorted(map(tuple, result.collect())) == [
        (i, *row) for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("file_system", ["mounted", "streamed", "relinking"])
def test_sorted_single_file_round_trips_on_each_file_system(
    as_if_large, tmp_path, monkeypatch, file_system
):
    original_concatenate = HadoopPath.concatenate

    def concatenate_without_checksums(folder, *args):
        # Hadoop's raw local file system supports the same concat API as HDFS.
        raw_path = HadoopPath(as_if_large, folder.path)
        raw_path._files = raw_path._files.getRaw()
        assert raw_path._files.hasPathCapability(
            raw_path._root, "fs.capability.paths.concat"
        )
        original_concatenate(raw_path, *args)

    if file_system != "mounted":
        monkeypatch.setattr(HadoopPath, "mounted_path", lambda _: None)
    if file_system == "relinking":
        monkeypatch.setattr(HadoopPath, "concatenate", concatenate_without_checksums)
    rows = [
        *make_adversarial_rows(400),
        *[(400, None, "")] * 3,
        (401, EDGE_CASE_STRINGS[-1], "\0"),
        (None, None, None),
    ]
    path = tmp_path / "new folder" / "one.csv"
    write_csv_file(create_local_df(as_if_large, rows[::-1], SCHEMA), str(path), ["id"])
    assert [
        entry.name for entry in path.parent.iterdir() if entry.suffix != ".crc"
    ] == ["one.csv"]
    assert sorted(
        map(tuple, read_csv_file(as_if_large, str(path), SCHEMA).collect())
    ) == [(i, *row) for i, row in enumerate(rows)]
    with path.open(newline="", encoding="utf-8") as lines:
        assert list(csv.reader(lines))[1:] == [
            ["" if value is None else str(value) for value in row] for row in rows
        ]


def test_write_cleans_up_on_failure_and_never_overwrites(spark, tmp_path, monkeypatch):
    def fail_merge(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(csv_exports, "join_files", fail_merge)
        write_csv_file(spark.range(5), f"{tmp_path}/one.csv", ["id"])
    assert not list(tmp_path.iterdir())
    write_csv_file(spark.range(2), f"{tmp_path}/one.csv", ["id"])
    with pytest.raises(FileExistsError):
        write_csv_file(spark.range(5), f"{tmp_path}/one.csv", ["id"])
    assert (tmp_path / "one.csv").read_text() == "id\n0\n1\n"


def test_file_cache_is_read_in_parallel_without_source(spark, awkward, tmp_path):
    extract.property_single_file_cache(spark, awkward, file=f"{tmp_path}/homes.csv")
    cached_df = extract.property_single_file_cache(
        session_with_split_size(spark, 20_000),
        "no-such-source",
        file=f"{tmp_path}/homes.csv",
    )
    assert_same_table(cached_df, run_sql(NUMBERED_EXTRACT, awkward))
    assert len(count_rows_per_task(cached_df)) > 3


def test_file_cache_accepts_externally_written_csv(spark, sample, tmp_path):
    expected = (
        run_sql(NUMBERED_EXTRACT, sample)
        .to_pandas()
        .sort_values("row_no", ignore_index=True)
        .replace("", None)
    )
    expected.rename(columns={"row_no": "extra"}).iloc[:, ::-1].to_csv(
        tmp_path / "homes.csv", index=False
    )
    cached_df = extract.property_single_file_cache(
        session_with_split_size(spark, 30_000),
        "no-such-source",
        file=f"{tmp_path}/homes.csv",
    )
    pd.testing.assert_frame_equal(
        cached_df.toArrow().sort_by("row_no").to_pandas(), expected
    )


def test_export_archives_previous_versions_and_rejects_non_export_directory(
    spark, tmp_path
):
    for n_rows in (5, 4, 3):
        export_csv(spark.range(n_rows), f"{tmp_path}/export")
    with pytest.raises(Exception, match="on purpose"):
        export_csv(
            spark.range(9).selectExpr("id", "string(raise_error('on purpose')) AS x"),
            f"{tmp_path}/export",
        )
    folders = "_export.earlier/000001", "_export.earlier/000002", "export"
    assert [
        sum(len(pd.read_csv(path)) for path in (tmp_path / name).glob("*.csv"))
        for name in folders
    ] == [5, 4, 3]
    with pytest.raises(FileExistsError, match="not an export"):
        export_csv(spark.range(1), str(tmp_path))

"""Read multiline CSV files of any size in parallel.

Spark reads such a file in a single task, because a reader that starts mid-file cannot distinguish a quoted
line break from a record delimiter. However, a line starts either inside or outside quotes. A first scan
therefore summarises each byte range for both start states, and a prefix sum of the ranges' quote
parities determines which applies (Ge et al., 2019). Each task then assembles and numbers its own
records. Only records that span a range boundary are shuffled.

A quote in an unquoted field, as in ``5" pipe``, is a literal character and would corrupt the parity. But an
odd-length run of quotes that does not start a field is either literal or closes a field. Both cases leave
the reader outside quotes, so the prefix sum resets there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.operators.joins import SideTable
from prepwright.operators.task_rows import map_rows

QUOTE, COMMA, RETURN, LINE_FEED = b'",\r\n'

RANGE_SUMMARY_SCHEMA = """range_id bigint, file_id bigint, start bigint,
    exits array<int>, n_records array<bigint>, is_sound array<boolean>"""
RECORD_FRAGMENT_SCHEMA = (
    "file_id bigint, start bigint, record_no bigint, record binary, is_whole boolean"
)


class IrregularQuotingError(ValueError):
    """Raised for CSV that parsers disagree on: text after a closing quote, an unclosed quote or a bare CR."""


def read_records(
    spark: SparkSession, paths: str | Sequence[str], forgiving: bool = False
) -> DataFrame:
    """Return raw records as ``(file_id, record_no, record)``, numbered per file with the header as 0.

    Records end with LF or CRLF. Quoted line breaks are preserved, and blank lines are skipped.
    Raises IrregularQuotingError if record boundaries cannot be determined reliably.

    A ``forgiving`` read splits records like Spark's native reader: text after a closing quote and a bare CR
    are treated as unquoted text. It still rejects an unclosed quote and a header that ends with a bare CR.
    """
    lines_df = _read_lines_in_fixed_ranges(spark, paths)
    ranges = SideTable.of(
        _resolve_quote_states(
            map_rows(
                lines_df,
                partial(_summarise_ranges, forgiving=forgiving),
                RANGE_SUMMARY_SCHEMA,
            )
        )
    )
    if not ranges.rows.filter("NOT is_sound").isEmpty():
        raise IrregularQuotingError(
            f"Quotes or line ends in {paths} do not follow RFC 4180"
        )
    joined_df = ranges.attach_to(lines_df, ["range_id"], match_nulls=False)

    def assemble_fragments(df: DataFrame) -> DataFrame:
        return df.select(*lines_df.columns, "inside", "records_before").mapInArrow(
            _assemble_records, RECORD_FRAGMENT_SCHEMA
        )

    records_df = (
        assemble_fragments(joined_df)
        .filter("is_whole")
        .select("file_id", "record_no", "record")
    )
    if not ranges.rows.filter("is_crossed").isEmpty():
        fragments = (
            assemble_fragments(joined_df.filter("is_crossed"))
            .filter("NOT is_whole")
            .groupBy("file_id", "record_no")
        )
        sorted_fragments = (
            "sort_array(collect_list(struct(start, string(record) AS text))).text"
        )
        records_df = records_df.union(
            fragments.agg(
                F.expr(f"binary(array_join({sorted_fragments}, '\\n')) AS record")
            )
        )
    strip_cr_sql = (
        "IF(endswith(record, X'0D'), substr(record, 1, length(record) - 1), record)"
    )
    return records_df.selectExpr(
        "file_id", "record_no", f"string({strip_cr_sql}) AS record"
    )


def split_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the files as LF-delimited lines, with byte ranges distributed across tasks."""
    return spark.read.text(paths, lineSep="\n")


def _read_lines_in_fixed_ranges(
    spark: SparkSession, paths: str | Sequence[str]
) -> DataFrame:
    """Read each line with its byte range, keeping the ranges stable across scans.

    Spark sizes ranges by the cores available at planning time, so losing or adding an executor would shift
    them. Converting to an RDD fixes the partitioning, and this RDD's rows never leave the JVM.
    """
    lines_df = split_lines(spark, paths).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_block_start AS start",
        "xxhash64(file_id, start) AS range_id",
        "binary(value) AS line",
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            lines_df._jdf.rdd(), lines_df._jdf.schema()
        ),
        spark,
    )


def _resolve_quote_states(summaries_df: DataFrame) -> DataFrame:
    """Resolve whether each range starts ``inside`` quotes (0 or 1), and derive its record offset and flags.

    The parity sum resets at the most recent range whose end state does not depend on its start state.
    """
    file_window = "OVER (PARTITION BY file_id ORDER BY start)"
    flips_at_reset = f"max(IF(exits[0] = exits[1], flips - exits[0], 0)) {file_window}"
    states_df = (
        summaries_df.selectExpr("*", f"sum(exits[0]) {file_window} AS flips")
        .selectExpr("*", f"int((flips - {flips_at_reset}) % 2) AS ends_inside")
        .selectExpr("*", f"lag(ends_inside, 1, 0) {file_window} AS inside")
    )
    return states_df.selectExpr(
        "range_id",
        "inside",
        f"sum(n_records[inside]) {file_window} - n_records[inside] AS records_before",
        "inside + ends_inside > 0 AS is_crossed",
        f"is_sound[inside] AND (ends_inside = 0 OR lead(start) {file_window} IS NOT NULL) AS is_sound",
    )


@dataclass(frozen=True)
class _LineBuffer:
    """A byte buffer of consecutive lines, with an LF before each line and two after the last.

    ``run_starts`` and ``run_ends`` hold the start and exclusive end offsets of each run of quotes.
    """

    data: np.ndarray
    starts: np.ndarray
    run_starts: np.ndarray
    run_ends: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array) -> _LineBuffer:
        joined = _join_lines(lines, [0, len(lines)])[0].as_py()
        data = np.frombuffer(b"\n" + joined + b"\n\n", np.uint8)
        sizes = pc.binary_length(lines).to_numpy() + 1
        run_bounds = np.flatnonzero(np.diff(data == QUOTE)) + 1
        return cls(data, 1 + sizes.cumsum() - sizes, run_bounds[::2], run_bounds[1::2])

    def states(self, start_state: int) -> np.ndarray:
        """Return whether the reader is inside quotes before each run and after the last, given ``start_state``."""
        is_odd = (self.run_ends - self.run_starts) % 2 == 1
        flips = start_state + is_odd.cumsum()
        flips_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~self._begins_field(), flips, 0)
        )
        return np.concatenate([[start_state], (flips - flips_at_reset) % 2]) == 1

    def begin_outside(self, states: np.ndarray) -> np.ndarray:
        return self._is_outside(self.starts, states)

    def is_blank(self) -> np.ndarray:
        return self._ends_line(self.starts)

    def is_sound(self, states: np.ndarray) -> bool:
        """Return whether every closing quote ends its field and no record ends with a bare CR."""
        closing_quote_ends = self.run_ends[
            (states[:-1] | self._begins_field()) & ~states[1:]
        ]
        cr_offsets = np.flatnonzero(self.data == RETURN)
        return bool(
            (
                (self.data[closing_quote_ends] == COMMA)
                | self._ends_line(closing_quote_ends)
            ).all()
            and self._ends_line(cr_offsets[self._is_outside(cr_offsets, states)]).all()
        )

    def first_has_inner_return(self) -> bool:
        return RETURN in self.data[: np.argmax(self.data[1:] == LINE_FEED)]

    def _begins_field(self) -> np.ndarray:
        """Return a mask of the quote runs that would start a field if they were outside quotes."""
        return np.isin(self.data[self.run_starts - 1], (COMMA, LINE_FEED))

    def _is_outside(self, offsets: np.ndarray, states: np.ndarray) -> np.ndarray:
        return ~states[np.searchsorted(self.run_starts, offsets)]

    def _ends_line(self, offsets: np.ndarray) -> np.ndarray:
        return self.data[offsets + (self.data[offsets] == RETURN)] == LINE_FEED


def _join_lines(lines: pa.Array, bounds: Sequence[int] | np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines), b"\n"
    )


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, int], Iterator[pa.Array]]]:
    """Yield each byte range's metadata columns and its chunks of lines, in order."""

    def iter_chunks() -> Iterator[tuple[dict[str, int], pa.Array]]:
        for batch in batches:
            ends = pc.run_end_encode(batch["range_id"]).run_ends.to_pylist()
            for start, end in zip([0, *ends], ends):
                yield batch.drop_columns("line").slice(start, 1).to_pylist()[0], batch[
                    "line"
                ][start:end]

    return (
        (metadata, map(itemgetter(1), group))
        for metadata, group in groupby(iter_chunks(), itemgetter(0))
    )


def _summarise_ranges(
    batches: Iterator[pa.RecordBatch], forgiving: bool
) -> Iterator[tuple]:
    """Yield each range's end state, record count and validity for both start states: outside and inside quotes."""
    for metadata, chunks in _group_by_range(batches):
        end_states = [0, 1]
        n_records = [0, 0]
        is_valid = [True, True]
        for chunk_index, buffer in enumerate(map(_LineBuffer.of, chunks)):
            header_has_bare_cr = (
                metadata["start"] == chunk_index == 0
                and buffer.first_has_inner_return()
            )
            for start_state in (0, 1):
                states = buffer.states(end_states[start_state])
                n_records[start_state] += np.count_nonzero(
                    buffer.begin_outside(states) & ~buffer.is_blank()
                )
                is_valid[start_state] &= (
                    not header_has_bare_cr if forgiving else buffer.is_sound(states)
                )
                end_states[start_state] = int(states[-1])
        yield metadata["range_id"], metadata["file_id"], metadata[
            "start"
        ], end_states, n_records, is_valid


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for metadata, chunks in _group_by_range(batches):
        for record_numbers, records, is_complete in _iter_range_records(
            chunks, metadata["inside"], metadata["records_before"]
        ):
            range_columns = {
                name: np.full(len(records), metadata[name])
                for name in ("file_id", "start")
            }
            yield pa.record_batch(
                {
                    **range_columns,
                    "record_no": record_numbers,
                    "record": records,
                    "is_whole": is_complete,
                }
            )


def _iter_range_records(
    chunks: Iterable[pa.Array], start_state: int, record_offset: int
) -> Iterator[tuple]:
    """Yield a range's records in batches. The first and last may be fragments of records that span ranges."""
    pending_lines = pa.array([], pa.binary())
    for chunk in chunks:
        lines = pa.concat_arrays([pending_lines, chunk])
        buffer = _LineBuffer.of(lines)
        states = buffer.states(start_state)
        bounds = np.flatnonzero(
            np.concatenate([[True], buffer.begin_outside(states)[1:], ~states[-1:]])
        )
        pending_lines = lines[bounds[-1] :]
        if len(bounds) > 1:
            is_complete = np.arange(len(bounds) - 1) >= start_state
            keep_mask = ~(is_complete & buffer.is_blank()[bounds[:-1]])
            record_numbers = (
                record_offset - start_state + np.arange(np.count_nonzero(keep_mask))
            )
            yield record_numbers, _join_lines(lines, bounds).filter(
                keep_mask
            ), is_complete[keep_mask]
            record_offset = record_offset - start_state + len(record_numbers)
            start_state = 0
    if len(pending_lines):
        yield np.array([record_offset - start_state]), _join_lines(
            pending_lines, [0, len(pending_lines)]
        ), np.array([False])

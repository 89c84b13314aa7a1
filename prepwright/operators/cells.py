"""Summarise any number of points with a bounded number of grid cells.

A cell stores the bounding box of its points, their weight and their first two moments. If no cluster
boundary crosses the box, k-means can assign the whole cell without reading its points
(Kanungo et al., 2002). Per-partition summaries can be merged into a summary of the whole table (Zhang,
Ramakrishnan and Livny, 1996).

The grids are nested and data-independent: at level 0 every double has its own cell, and each
further level doubles the cell width along one more axis. A summary uses the finest grid with at
most ``max_cells`` non-empty cells, so it does not depend on how the points are partitioned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.operators.task_rows import map_rows, iter_rows
from prepwright.session import get_merge_level_sizes

# The base-2 exponent range that covers all doubles.
LOWEST_EXPONENT, HIGHEST_EXPONENT = -1074, 1024
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_COORDINATES_PER_CHUNK = 2**20
SUMMARIES_PER_MERGE = 32


@dataclass(frozen=True)
class GridCells:
    """Summary statistics of grid cells, with one column of ``figures`` per cell.

    Moments are relative to the cell's lower corner to preserve floating-point precision.
    """

    figures: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray, weights: np.ndarray) -> GridCells:
        """Create one cell per point. ``points`` has one row per axis."""
        return cls(
            np.vstack(
                [weights, np.zeros_like(weights), points, points, np.zeros_like(points)]
            )
        )

    @classmethod
    def from_bytes(cls, data: bytes, n_axes: int) -> GridCells:
        return cls(np.frombuffer(data).reshape(2 + 3 * n_axes, -1))

    def __len__(self) -> int:
        return self.figures.shape[1]

    @property
    def weights(self) -> np.ndarray:
        return self.figures[0]

    @property
    def per_axis(self) -> np.ndarray:
        """The lower bounds, upper bounds and weighted sums of offsets from the lower bounds."""
        return self.figures[2:].reshape(3, len(self.figures) // 3, -1)

    @property
    def means(self) -> np.ndarray:
        lows, _, sums = self.per_axis
        return lows + sums / self.weights

    def merged(self, order: np.ndarray, sizes: np.ndarray) -> GridCells:
        """Reorder the cells by ``order`` and merge consecutive groups of the given ``sizes`` into one cell each."""
        parts = GridCells(self.figures.take(order, axis=1))
        starts = sizes.cumsum() - sizes
        lows, highs, sums = parts.per_axis
        corners = np.minimum.reduceat(lows, starts, axis=1)
        origins = corners.repeat(sizes, axis=1)
        totals = np.add.reduceat(
            [parts.weights, parts._squares_about(origins)], starts, axis=1
        )
        sums = np.add.reduceat(sums + parts.weights * (lows - origins), starts, axis=1)
        return GridCells(
            np.vstack(
                [totals, corners, np.maximum.reduceat(highs, starts, axis=1), sums]
            )
        )

    def settled_totals(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate the cells that lie entirely within one cluster.

        Returns each cluster's weight, inertia and sums, and a mask of the cells that may span several clusters.
        """
        lows, highs, sums = self.per_axis
        midpoints = lows + (highs - lows) / 2
        widths = 2 * np.maximum(highs - midpoints, midpoints - lows)
        sq_dists = squared_distances(midpoints, centres)
        labels = sq_dists.argmin(axis=0)
        # The most that any corner of the cell narrows the squared-distance gap between another centre and the nearest.
        margin = sum(
            width * np.abs(axis[:, None] - axis[labels])
            for width, axis in zip(widths, centres.T)
        )
        n_candidates = ((1 - 1e-12) * sq_dists - sq_dists.min(axis=0) <= margin).sum(
            axis=0
        )
        is_split = (n_candidates > 1) & widths.any(axis=0)
        terms = (
            self.weights,
            self._squares_about(centres.T[:, labels]),
            *(sums + self.weights * lows),
        )
        return (
            sums_by_cluster(
                np.where(is_split, len(centres), labels), terms, len(centres)
            ),
            is_split,
        )

    def _squares_about(self, origins: np.ndarray) -> np.ndarray:
        lows, _, sums = self.per_axis
        shifts = lows - origins
        return self.figures[1] + (shifts * (2 * sums + self.weights * shifts)).sum(
            axis=0
        )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point.

    ``points`` has one row per axis, and ``centres`` has one column per axis.
    """
    return sum((axis - centres[..., i, None]) ** 2 for i, axis in enumerate(points))


def sums_by_cluster(
    labels: np.ndarray, terms: Iterable[np.ndarray], k: int
) -> np.ndarray:
    """Sum the terms by cluster label, with one row for each of the first ``k`` clusters and one column per term."""
    return np.stack([np.bincount(labels, term, k)[:k] for term in terms], axis=1)


def assign_to_finest_grid(
    points: np.ndarray, max_cells: int, level: int = 0
) -> tuple[int, np.ndarray, np.ndarray]:
    """Assign points to the finest grid, starting from ``level``, that has at most ``max_cells`` non-empty cells.

    Returns the grid level, the indices that sort the points by cell, and the number of points per cell.
    """

    def fits(candidate: int) -> bool:
        return (
            np.count_nonzero(np.diff(np.sort(_cell_keys(points, candidate))))
            < max_cells
        )

    if points.shape[1] > max_cells and not fits(level):
        level = bisect_left(
            range((HIGHEST_EXPONENT - LOWEST_EXPONENT) * len(points)),
            True,
            level + 1,
            key=fits,
        )
    keys = _cell_keys(points, level)
    order = keys.argsort()
    ends = np.flatnonzero(np.diff(keys[order])) + 1
    return level, order, np.diff(np.concatenate([[0], ends, [len(keys)]]))


def _cell_keys(points: np.ndarray, level: int) -> np.ndarray:
    """Hash each point's cell. A hash collision is harmless, as it only merges two cells into a larger one."""
    exponents = (
        (level + np.arange(len(points), dtype=np.int32)) // len(points)
        + LOWEST_EXPONENT
    )[:, None]
    with np.errstate(over="ignore"):
        grid_coords = np.trunc(np.ldexp(points, -exponents))
    corners = (
        np.where(np.isfinite(grid_coords), np.ldexp(grid_coords, exponents), points)
        + 0.0
    )
    keys = np.zeros(points.shape[1], np.uint64)
    for bits in corners.view(np.uint64):
        keys += bits
        keys = (keys ^ keys >> 32) * ODD_MULTIPLIER
        keys ^= keys >> 29
    return keys


def iter_point_chunks(
    batches: Iterable[pa.RecordBatch],
    axes: Sequence[str],
    target_points: int = MAX_COORDINATES_PER_CHUNK,
) -> Iterator[tuple[str, Iterator[np.ndarray]]]:
    """Yield ``(group, chunks)`` for each sequence of consecutive rows with the same ``group``.

    A chunk is an array of bounded size with one row per axis and a final row of weights.
    Once a chunk reaches ``target_points``, the next batch starts a new one.
    """
    flush_threshold = min(MAX_COORDINATES_PER_CHUNK, target_points * (len(axes) + 1))

    def iter_group_slices() -> Iterator[tuple[str, np.ndarray]]:
        for batch in batches:
            values = np.array(
                [batch[name].to_numpy() for name in (*axes, "weight")], np.float64
            )
            runs = pc.run_end_encode(batch["group"])
            yield from zip(
                runs.values.to_pylist(),
                np.split(values, runs.run_ends.to_numpy(), axis=1),
            )

    def iter_chunks(slices: Iterable[tuple[str, np.ndarray]]) -> Iterator[np.ndarray]:
        buffer, size = [], 0
        for _, values in slices:
            buffer.append(values)
            size += values.size
            if size >= flush_threshold:
                chunk, buffer, size = np.hstack(buffer), [], 0
                yield chunk
        if buffer:
            yield np.hstack(buffer)

    return (
        (group, iter_chunks(slices))
        for group, slices in groupby(iter_group_slices(), itemgetter(0))
    )


def build_cell_summaries(
    points: DataFrame, axes: Sequence[str], max_cells: int
) -> DataFrame:
    """Build a few partial summaries ``(group, branch, level, cells)`` per group for ``merge_cell_summaries``.

    ``points`` has ``group``, ``weight`` and the ``axes``, with each group's rows contiguous within a partition.
    When there are many partitions, their summaries are first merged by tree aggregation.
    """
    schema = "group string, branch int, level int, cells binary"
    summaries = map_rows(
        points,
        partial(_summarise_partition, axes=list(axes), max_cells=max_cells),
        schema,
    )
    summaries = summaries.withColumn("branch", F.spark_partition_id())
    for n_branches in get_merge_level_sizes(
        points.rdd.getNumPartitions(), SUMMARIES_PER_MERGE
    ):
        branches = summaries.withColumn(
            "branch", F.col("branch") % n_branches
        ).repartition("group", "branch")
        merge = partial(_merge_branches, n_axes=len(axes), max_cells=max_cells)
        summaries = map_rows(
            branches.sortWithinPartitions("group", "branch"), merge, schema
        )
    return summaries


def merge_cell_summaries(
    summaries: Iterable[dict[str, Any]], n_axes: int, max_cells: int
) -> tuple[int, GridCells]:
    """Merge rows from ``build_cell_summaries`` into one summary and return its grid level and cells."""
    return _merge_to_common_grid(
        (
            (row["level"], GridCells.from_bytes(row["cells"], n_axes))
            for row in summaries
        ),
        max_cells,
    )


def _merge_to_common_grid(
    summaries: Iterable[tuple[int, GridCells]], max_cells: int
) -> tuple[int, GridCells]:
    acc: list[tuple[int, GridCells]] = []
    for batch in batched(summaries, 2):
        levels, cells = zip(*acc, *batch)
        combined = GridCells(np.hstack([part.figures for part in cells]))
        level, order, sizes = assign_to_finest_grid(
            combined.per_axis[0], max_cells, max(levels)
        )
        acc = [(level, combined.merged(order, sizes))]
    return acc[0]


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], axes: list[str], max_cells: int
) -> Iterator[tuple]:
    # A merge uses many times the memory of its input, so add points in chunks about the size of the summary.
    for group, chunks in iter_point_chunks(batches, axes, max_cells):
        level, cells = _merge_to_common_grid(
            ((0, GridCells.of_points(c[:-1], c[-1])) for c in chunks), max_cells
        )
        yield group, None, level, cells.figures.tobytes()


def _merge_branches(
    batches: Iterator[pa.RecordBatch], n_axes: int, max_cells: int
) -> Iterator[tuple]:
    for branch_key, summaries in groupby(
        iter_rows(batches), itemgetter("group", "branch")
    ):
        level, cells = merge_cell_summaries(summaries, n_axes, max_cells)
        yield *branch_key, level, cells.figures.tobytes()

"""Run one k-means iteration for many models at once, assigning whole cells of points where possible.

The points are stored once in blocks, sorted into small cells that each have a summary. An iteration
uses a cell's summary unless a cluster boundary may cross it, and computes per-point distances only for
those boundary cells. Blocks cover narrow ranges of the space, so that fraction shrinks as the data grows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from prepwright.operators.cells import (
    GridCells,
    assign_to_finest_grid,
    iter_point_chunks,
    squared_distances,
    sums_by_cluster,
)
from prepwright.operators.task_rows import map_rows, iter_rows, small_arrow_batches
from prepwright.sources.scratch import checkpoint_to_parquet

POINTS_PER_CELL = 16
BLOCK_BYTES = 2**19
# Above this many tasks, partial sums are aggregated in Spark before being collected to the driver.
MAX_FETCHED_TASKS = 32

# Each model's centres, one per row, keyed by (group, model number).
Centres = dict[tuple[str, int], np.ndarray]


@dataclass(frozen=True)
class PointBlock:
    """Grid cells and their points.

    ``sizes`` is the number of points per cell. ``points`` has one row per axis and a final row of weights.
    """

    cells: GridCells
    sizes: np.ndarray
    points: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping[str, Any], n_axes: int) -> PointBlock:
        points = np.frombuffer(row["points"]).reshape(n_axes + 1, -1)
        return cls(
            GridCells.from_bytes(row["cells"], n_axes),
            np.frombuffer(row["sizes"], np.int64),
            points,
        )

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """Return one row per cluster with its weight, inertia and weighted sum along each axis."""
        totals, is_split = self.cells.settled_totals(centres)
        *points, weights = self.points.compress(is_split.repeat(self.sizes), axis=1)
        sq_dists = squared_distances(points, centres)
        terms = (weights * value for value in (1, sq_dists.min(axis=0), *points))
        return totals + sums_by_cluster(sq_dists.argmin(axis=0), terms, len(centres))


def partition_points(points: DataFrame) -> DataFrame:
    """Range-partition the points so that small groups stay together and large ones are split on the first axis."""
    return points.repartitionByRange(*points.columns).sortWithinPartitions(
        "group", "x0"
    )


def build_point_blocks(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Pack the points into blocks and checkpoint them to Parquet, one row per block.

    ``points`` must have ``group``, the ``axes`` and ``weight``, with no missing values.
    """
    schema = "group string, cells binary, sizes binary, points binary"
    return checkpoint_to_parquet(
        map_rows(
            partition_points(points), partial(_pack_blocks, axes=list(axes)), schema
        )
    )


def cluster_totals(
    blocks: DataFrame, axes: Sequence[str], centres: Centres
) -> dict[tuple[str, int], np.ndarray]:
    """Sum ``PointBlock.totals`` for each model over all blocks in its group.

    Ties go to the cluster with the lowest index. An empty cluster has all-zero totals.
    """
    offsets = np.cumsum([0, *map(len, centres.values())])
    models = defaultdict(list)
    for offset, ((group, _), model_centres) in zip(offsets, centres.items()):
        if len(model_centres):
            models[group].append((offset, model_centres))
    stat_columns = ["weight", "inertia", *axes]
    totals = np.zeros((offsets[-1], len(stat_columns)))
    if models:
        task = partial(
            _compute_partition_totals,
            figures=stat_columns,
            models=dict(models),
            n_clusters=len(totals),
        )
        sums = blocks.mapInArrow(
            task,
            ", ".join(["cluster bigint", *(f"{name} double" for name in stat_columns)]),
        )
        if blocks.rdd.getNumPartitions() > MAX_FETCHED_TASKS:
            sums = sums.groupBy("cluster").sum(*stat_columns)
        with small_arrow_batches(blocks.sparkSession):
            clusters, *columns = (
                column.to_numpy() for column in sums.toArrow().columns
            )
        np.add.at(totals, clusters, np.column_stack(columns))
    return dict(zip(centres, np.split(totals, offsets[1:-1])))


def _pack_blocks(batches: Iterator[pa.RecordBatch], axes: list[str]) -> Iterator[tuple]:
    for group, chunks in iter_point_chunks(batches, axes):
        for chunk in chunks:
            _, order, sizes = assign_to_finest_grid(
                chunk[:-1], chunk.shape[1] // POINTS_PER_CELL + 1
            )
            by_cell = np.stack([order, np.arange(len(sizes)).repeat(sizes)])
            for indices, cell_ids in np.array_split(
                by_cell, chunk.nbytes // BLOCK_BYTES + 1, axis=1
            ):
                points = chunk.take(indices, axis=1)
                sizes = np.bincount(cell_ids - cell_ids[0])
                summary = GridCells.of_points(points[:-1], points[-1]).merged(
                    np.arange(len(indices)), sizes
                )
                yield group, summary.figures.tobytes(), sizes.tobytes(), points.tobytes()


def _compute_partition_totals(
    batches: Iterator[pa.RecordBatch],
    figures: list[str],
    models: Mapping[str, list[tuple[int, np.ndarray]]],
    n_clusters: int,
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((n_clusters, len(figures)))
    for row in iter_rows(batches):
        block = PointBlock.from_row(row, len(figures) - 2)
        for offset, centres in models.get(row["group"], ()):
            totals[offset : offset + len(centres)] += block.totals(centres)
    non_empty = np.flatnonzero(totals[:, 0])
    yield pa.record_batch(
        [non_empty, *totals[non_empty].T.copy()], names=["cluster", *figures]
    )

"""Cluster near-duplicate embeddings using an exact metric range join.

For unit vectors, a cosine similarity of at least t is equivalent to a distance of at most ``sqrt(2 - 2t)``.
Sampled pivots partition the space into Voronoi cells, and each vector is assigned to its nearest pivot. By the
triangle inequality, it can have a neighbour in another cell only if that cell's pivot is at most twice
the radius further away, so it is replicated only to those cells (Das Sarma, He and Chaudhuri,
2014). Cells are then joined independently, with large cells split into tiles. Tasks return link counts and
spanning trees rather than all matching pairs.

The join is always exact, which can be expensive: for uniformly distributed high-dimensional vectors, the
bounds prune no cells and the cost is quadratic in the group size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    runs,
)
from prepwright.llm.batches import Columns, map_groups, numbers
from prepwright.llm.components import connected_components, with_component
from prepwright.llm.frames import replicate_to_tiles, skew_join
from prepwright.sources.scratch import ScratchScope, checkpoint_to_parquet

# These control cell and task sizes and do not affect results.
MAX_PIVOT_BYTES = 32 * 2**20
VECTORS_PER_TILE_SIDE = 2048
COSINES_PER_BATCH = 2**20
# Tolerance so that rounding errors never prevent replication to a neighbouring cell.
DISTANCE_SLACK = 1e-6


def link_embeddings(
    vectors: DataFrame,
    threshold: float,
    within: Sequence[str] = (),
    cell_size: int = 1024,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``, they have the
    same dimension and they match on the ``within`` columns. ``component_id`` is the smallest id in the
    connected component. A row has no links if its id, its vector or a ``within`` column is null, or if the
    vector is empty, zero or has a null or non-finite element. Duplicate rows are linked to each other,
    and valid rows with the same id belong to the same component.
    """
    is_valid = F.expr(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    for name in within:
        is_valid &= F.col(name).isNotNull()
    labels = (F.col(name).alias(f"label_{i}") for i, name in enumerate(within))
    group_key = F.when(
        is_valid, F.to_json(F.struct(F.size("embedding").alias("length"), *labels))
    )
    hashed_df = vectors.select(
        F.col("vec_id").cast("bigint"), "embedding", group_key.alias("group")
    ).selectExpr(
        "*",
        "xxhash64(group, embedding) AS hash_1",
        "xxhash64(embedding, group, 1) AS hash_2",
    )
    valid_df = hashed_df.filter("group IS NOT NULL")
    hash_cols = ["hash_1", "hash_2"]
    with ScratchScope(vectors.sparkSession) as scratch:
        dedup_aggs = F.min("vec_id").alias("node"), F.count("*").alias("copies")
        points = scratch.table(
            valid_df.groupBy("group", "embedding", *hash_cols).agg(*dedup_aggs)
        )
        assignments = scratch.table(
            _Pivots.draw(points, cell_size).place(points, threshold)
        )
        matches = checkpoint_to_parquet(_join_cells(assignments, threshold))
        link_aggs = F.min("node").alias("node"), F.expr("sum(n_similar) - 1 AS n_links")
        link_counts = matches.groupBy(*hash_cols).agg(*link_aggs)
        linked = checkpoint_to_parquet(
            skew_join(
                hashed_df.select("vec_id", *hash_cols), link_counts, hash_cols, "left"
            )
        )
        components = connected_components(
            matches.select("node", "root").union(linked.select("vec_id", "node"))
        )
    return with_component(linked, "node", components).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


@dataclass(frozen=True)
class _Pivots:
    """Unit-length pivot vectors by group. A group with fewer than two pivots forms a single cell."""

    by_group: dict[str, np.ndarray]

    @classmethod
    def draw(cls, points: DataFrame, cell_size: int) -> _Pivots:
        n_points, max_row_bytes = points.selectExpr(
            "count(*)", "max(8 * size(embedding) + octet_length(group))"
        ).first()
        n_pivots = min(n_points // cell_size, MAX_PIVOT_BYTES // (max_row_bytes or 1))
        candidates = points.filter(
            F.col("hash_1") / 2.0**64 + 0.5 < 2 * n_pivots / max(n_points, 1)
        )
        sample = (
            candidates.orderBy("hash_1")
            .limit(n_pivots)
            .select("group", "embedding")
            .toArrow()
        )
        return cls(
            {
                group: _normalise_vectors(rows["embedding"].combine_chunks())
                for group, rows in _iter_groups(sample)
            }
        )

    def place(self, points: DataFrame, threshold: float) -> DataFrame:
        """Add each point's primary cell (``home``) and the list of all ``cells`` it is assigned to."""
        radius = math.sqrt(max(2 - 2 * threshold, 0)) + DISTANCE_SLACK

        def add_cell_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, rows in (
                part for batch in batches for part in _iter_groups(batch)
            ):
                pivots = self.by_group.get(
                    group, _normalise_vectors(rows["embedding"][:1])
                )
                chunk_size = max(COSINES_PER_BATCH // len(pivots), 1)
                for chunk in (
                    rows.slice(start, chunk_size)
                    for start in range(0, len(rows), chunk_size)
                ):
                    home, cell_mask = assign_cells(
                        _normalise_vectors(chunk["embedding"]), pivots, radius
                    )
                    cells = to_list_array(
                        np.nonzero(cell_mask)[1],
                        lengths_to_offsets(cell_mask.sum(axis=1)),
                    )
                    yield chunk.append_column("home", pa.array(home)).append_column(
                        "cells", cells
                    )

        return points.mapInArrow(
            add_cell_columns,
            f"{points.schema.toNullable().toDDL()}, home bigint, cells array<bigint>",
        )


def _iter_groups[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[str, Rows]]:
    rows = rows.sort_by("group")
    groups = numbers(rows["group"])
    return (
        (groups[start], rows.slice(start, length))
        for start, length in zip(*runs(run_start_mask(groups)))
    )


def _scale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two, which preserves precision and keeps squares within float64 range."""
    matrix = (
        numbers(embeddings.flatten()).astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = _scale_vectors(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest pivot and a mask of the cells it must be assigned to."""
    distances = np.sqrt(np.maximum(2 - 2 * points @ pivots.T, 0))
    home = distances.argmin(axis=1, keepdims=True)
    cells = np.arange(len(pivots))
    min_distances = distances.min(axis=1, keepdims=True)
    pivot_distances = (
        np.sqrt(np.maximum(2 - 2 * pivots[home[:, 0]] @ pivots.T, 0)) + DISTANCE_SLACK
    )
    in_range = distances - min_distances <= 2 * radius
    # The boundary between two cells is a hyperplane, and any neighbour across it is at least as far as the boundary.
    near_boundary = distances**2 - min_distances**2 <= 2 * radius * pivot_distances
    # Both endpoints of a link pass these checks, so each pair of cells only needs to replicate in one direction.
    is_sender = (cells > home) == ((cells + home) % 2 == 0)
    return home[:, 0], (cells == home) | (in_range & near_boundary & is_sender)


def _join_cells(assignments: DataFrame, threshold: float) -> DataFrame:
    members = assignments.selectExpr(
        "* EXCEPT (cells)", "explode(cells) AS cell"
    ).selectExpr("*", "cell = home AS is_host")
    part_counts = members.groupBy("group", "cell").agg(
        F.expr(f"ceil(count_if(is_host) / {VECTORS_PER_TILE_SIDE}) AS host_parts"),
        F.expr(f"ceil(count_if(NOT is_host) / {VECTORS_PER_TILE_SIDE}) AS guest_parts"),
    )
    tiled = replicate_to_tiles(
        skew_join(members, part_counts, ["group", "cell"]), "hash_2"
    )
    schema = "hash_1 bigint, hash_2 bigint, node bigint, n_similar bigint, root bigint"
    tile_keys = ["group", "cell", "left_part", "right_part"]
    return map_groups(
        tiled, tile_keys, partial(_join_tile, threshold=threshold), schema
    )


def _join_tile(tile: pa.RecordBatch, threshold: float) -> Columns:
    """For each matched point in the tile, return its matching row count and the smallest node id in its component."""
    matrix = _scale_vectors(tile["embedding"])
    copies = numbers(tile["copies"])
    nodes = numbers(tile["node"])
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    left, right = (
        np.flatnonzero(numbers(tile["part"]) == numbers(tile[side]))
        for side in ("left_part", "right_part")
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    right_vectors = matrix[right].T
    for chunk in np.array_split(left, len(left) * len(right) // COSINES_PER_BATCH + 1):
        i, j = np.nonzero(
            matrix[chunk]
            @ right_vectors
            / np.sqrt(sq_norms[chunk, None] * sq_norms[right])
            >= threshold
        )
        adjacency[chunk[i], right[j]] = adjacency[right[j], chunk[i]] = True
    if tile["left_part"][0] == tile["right_part"][0]:
        np.fill_diagonal(adjacency, True)
    matched = np.flatnonzero(adjacency.any(axis=1))
    n_similar = [copies[adjacency[point]].sum() for point in matched]
    roots = nodes.copy()
    unvisited = np.ones(len(tile), bool)
    for start in matched[np.argsort(nodes[matched])]:
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return (
        tile["hash_1"].take(matched),
        tile["hash_2"].take(matched),
        nodes[matched],
        n_similar,
        roots[matched],
    )

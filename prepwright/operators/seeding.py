"""The first stage of a k-means fit: run every trial to convergence on a grid-cell summary of the points.

Each task handles one group and one value of k. Trials are initialised with greedy k-means++ (Arthur and
Vassilvitskii, 2007) and iterate until no cell changes cluster, recomputing distances only for cells whose
bounds no longer guarantee their assignment (Hamerly, 2010). The best trial is then refined by single-swap
local search (Kanungo et al., 2004). If no cell ends up straddling a cluster boundary, as when each cell is
a single point, the trial has also converged on the underlying points and needs no pass over them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.operators.cells import (
    GridCells,
    build_cell_summaries,
    merge_cell_summaries,
    squared_distances,
    sums_by_cluster,
)
from prepwright.operators.task_rows import map_rows, iter_rows

MAX_ITERATIONS = 300
MAX_DISTANCES_PER_CHUNK = 2**18
TRIAL_SCHEMA = "group string, model_no int, centres array<array<double>>, n_points bigint, inertia double, is_exact boolean"


@dataclass(frozen=True)
class SearchConfig:
    """Search budget and convergence settings for a k-means fit.

    Each of ``tries`` trials is fitted on a summary of the points with at most ``cells`` cells, and the
    best is refined with up to ``swaps`` centroid swaps. Unless the summary determines every point's
    cluster, a trial then iterates over the full data until its relative decrease in inertia falls below
    ``tolerance``. Each stage is limited to ``max_passes`` iterations.
    """

    tries: int = 10
    tolerance: float = 1e-4
    max_passes: int = MAX_ITERATIONS
    cells: int = 2**14
    swaps: int = 3

    def __post_init__(self) -> None:
        if self.tries < 1 or self.cells < 1 or self.tolerance < 0:
            raise ValueError(
                f"A fit needs a try, a cell and a tolerance that is not negative: {self}"
            )


class _TrialResult(NamedTuple):
    inertia: float
    centres: np.ndarray
    owners: np.ndarray


def comparable(inertia: float) -> float:
    """Round inertia to 12 significant digits so equally good clusterings tie regardless of summation order."""
    return float(f"{inertia:.11e}")


def fit_trials_on_summaries(
    points: DataFrame,
    axes: Sequence[str],
    sizes: Sequence[int],
    seed: int,
    effort: SearchConfig,
    n_tasks: int,
) -> DataFrame:
    """Fit each group's trials, returning ``(group, model_no, centres, n_points, inertia, is_exact)``.

    Centroids are sorted. Trials for ``sizes[i]`` are numbered from ``i * effort.tries``, and identical
    clusterings are deduplicated, keeping the first. The metrics cover all points if ``is_exact``.
    """
    if not sizes or min(sizes) < 1:
        raise ValueError("A fit needs at least one model and one cluster")
    # Each grid level merges at most three cells into one, so a summary retains more cells than the largest k.
    max_cells = max(effort.cells, 3 * max(sizes))
    summaries = build_cell_summaries(points, axes, max_cells)
    summaries_per_k = summaries.selectExpr(
        "*", f"explode(sequence(0, {len(sizes) - 1})) AS size_no"
    )
    partitioned_df = summaries_per_k.repartitionById(
        n_tasks, F.expr(f"pmod(hash(group), {n_tasks}) - size_no")
    )
    fit_partition = partial(
        _run_trials,
        n_axes=len(axes),
        sizes=list(sizes),
        seed=seed,
        effort=effort,
        max_cells=max_cells,
    )
    return map_rows(
        partitioned_df.sortWithinPartitions("group", "size_no"),
        fit_partition,
        TRIAL_SCHEMA,
    )


def _run_trials(
    batches: Iterator[pa.RecordBatch],
    n_axes: int,
    sizes: list[int],
    seed: int,
    effort: SearchConfig,
    max_cells: int,
) -> Iterator[tuple]:
    for (group, k_idx), summaries in groupby(
        iter_rows(batches), itemgetter("group", "size_no")
    ):
        _, cells = merge_cell_summaries(summaries, n_axes, max_cells)
        rng = np.random.default_rng([seed % 2**64, k_idx])
        for trial_idx, centroids in _fit_distinct_trials(
            cells, sizes[k_idx], effort, rng
        ):
            totals, straddles_boundary = cells.settled_totals(centroids)
            metrics = (
                int(cells.weights.sum()),
                totals[:, 1].sum(),
                not straddles_boundary.any(),
            )
            yield group, k_idx * effort.tries + trial_idx, centroids.tolist(), *metrics


def _fit_distinct_trials(
    cells: GridCells, k: int, effort: SearchConfig, rng: np.random.Generator
) -> list[tuple[int, np.ndarray]]:
    points, weights = cells.means, cells.weights
    if len(cells) <= k:
        return [
            (0, points.T[np.lexsort(points[::-1])].take(range(k), axis=0, mode="clip"))
        ]

    def fit_trials(initial_centroids: np.ndarray) -> Iterator[_TrialResult]:
        for chunk in np.array_split(
            initial_centroids,
            min(
                len(initial_centroids),
                len(initial_centroids) * k * len(cells) // MAX_DISTANCES_PER_CHUNK + 1,
            ),
        ):
            centroids, labels = run_lloyd(
                points,
                weights,
                init_kmeans_plus_plus(points, weights, chunk, k, rng),
                effort.max_passes,
            )
            inertias = np.einsum(
                "tp,p->t", squared_distances(points, centroids).min(axis=1), weights
            )
            yield from map(_TrialResult, map(comparable, inertias), centroids, labels)

    trials = list(fit_trials(np.empty((effort.tries, 0, len(points)))))
    best_idx = min(range(effort.tries), key=lambda i: trials[i].inertia)
    for _ in range(effort.swaps if k > 1 else 0):
        centroid_subsets = [
            np.delete(trials[best_idx].centres, drop_idx, axis=0)
            for drop_idx in rng.permutation(k)[: effort.tries]
        ]
        best_swap = min(
            fit_trials(np.array(centroid_subsets)), key=attrgetter("inertia")
        )
        if best_swap.inertia < trials[best_idx].inertia:
            trials[best_idx] = best_swap
        elif sum(trial.inertia == trials[best_idx].inertia for trial in trials) > 1:
            break
    distinct_trials = {}
    for trial_idx, (_, centroids, labels) in enumerate(trials):
        order = np.lexsort(centroids.T[::-1])
        distinct_trials.setdefault(
            order.argsort()[labels].tobytes(), (trial_idx, centroids[order])
        )
    return list(distinct_trials.values())


def init_kmeans_plus_plus(
    points: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Extend each trial's ``centroids`` to ``k``, greedily adding the best of a few distance-weighted candidates."""
    trial_indices = np.arange(len(centroids))
    min_sq_dists = squared_distances(points, centroids).min(axis=1, initial=np.inf)
    while (n_chosen := centroids.shape[1]) < k:
        cum_weights = (
            weights * (min_sq_dists if n_chosen else np.ones_like(min_sq_dists))
        ).cumsum(axis=1)
        draws = (
            rng.random((len(trial_indices), 2 + int(math.log(k)) if n_chosen else 1))
            * cum_weights[:, -1:]
        )
        candidates = points.T[
            (cum_weights[:, None, :-1] <= draws[..., None]).sum(axis=2)
        ]
        candidate_sq_dists = np.minimum(
            min_sq_dists[:, None], squared_distances(points, candidates)
        )
        best_indices = np.einsum("tcp,p->tc", candidate_sq_dists, weights).argmin(
            axis=1
        )
        centroids = np.hstack(
            [centroids, candidates[trial_indices, best_indices, None]]
        )
        min_sq_dists = candidate_sq_dists[trial_indices, best_indices]
    return centroids


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on a batch of trials, returning each trial's final centroids and cluster labels.

    A point's margin is the distance to its second-nearest centroid minus the distance to its nearest.
    Centroid shifts reduce the margin, and the point's distances are recomputed only once it reaches zero.
    """
    n_trials, k, _ = centroids.shape
    weighted_terms = np.vstack([weights, weights * points])
    trial_indices = np.arange(n_trials)
    labels = np.full((n_trials, len(weights)), n_trials * k)
    margins = np.zeros((n_trials, len(weights)))
    totals = np.zeros((n_trials * k, len(weighted_terms)))
    for _ in range(max_iterations):
        stale = np.flatnonzero(margins <= 0)
        stale_trials, stale_points = np.divmod(stale, len(weights))
        stale_counts = np.bincount(stale_trials, minlength=n_trials)
        sq_dists = sum(
            (coords[stale_points] - centroid_coords.repeat(stale_counts, axis=1)) ** 2
            for coords, centroid_coords in zip(points, centroids.T)
        )
        nearest, min_sq_dists, second_sq_dists = _nearest_two(sq_dists)
        margins.ravel()[stale] = np.sqrt(second_sq_dists) - np.sqrt(min_sq_dists)
        old_labels = labels.ravel()[stale]
        new_labels = k * stale_trials + nearest
        changed = np.flatnonzero(old_labels != new_labels)
        if not len(changed):
            break
        labels.ravel()[stale], changed_terms = (
            new_labels,
            weighted_terms[:, stale_points[changed]],
        )
        totals += sums_by_cluster(
            new_labels[changed], changed_terms, n_trials * k
        ) - sums_by_cluster(old_labels[changed], changed_terms, n_trials * k)
        flat_centroids = centroids.reshape(n_trials * k, -1)
        means = np.divide(
            totals[:, 1:],
            totals[:, :1],
            out=flat_centroids.copy(),
            where=totals[:, :1] > 0,
        )
        centroid_shifts = np.sqrt(((means - flat_centroids) ** 2).sum(axis=1)).reshape(
            n_trials, k
        )
        margins -= (
            centroid_shifts + centroid_shifts.max(axis=1, keepdims=True)
        ).ravel()[labels]
        centroids = means.reshape(centroids.shape)
    return centroids, (labels - k * trial_indices[:, None]) % k


def _nearest_two(sq_dists: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's argmin (the first row on a tie) and its two smallest values."""
    nearest = np.zeros(sq_dists.shape[1], np.int32)
    min_sq_dists = sq_dists[0]
    second_sq_dists = np.full(sq_dists.shape[1], np.inf)
    for i, row in enumerate(sq_dists[1:], start=1):
        np.maximum(nearest, (row < min_sq_dists) * np.int32(i), out=nearest)
        np.minimum(second_sq_dists, np.maximum(min_sq_dists, row), out=second_sq_dists)
        np.minimum(min_sq_dists, row, out=min_sq_dists)
    return nearest, min_sq_dists, second_sq_dists

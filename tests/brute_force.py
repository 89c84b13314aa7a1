"""Brute-force NumPy and pandas reference implementations for validating distributed results."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd


def read(source: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{source}/{table_name}.parquet")


def get_complete_points(pdf: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return pdf[list(features)].dropna().to_numpy(dtype=float)


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    sq_distances = np.square(points[:, None, :] - centres[None, :, :]).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def lloyd(points: np.ndarray, centres: np.ndarray, max_iter: int = 300) -> np.ndarray:
    for _ in range(max_iter):
        assignments, _ = find_nearest_centres(points, centres)
        clusters = [points[assignments == j] for j in range(len(centres))]
        new_centres = np.array(
            [
                members.mean(axis=0) if len(members) else old
                for members, old in zip(clusters, centres)
            ]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def compute_best_inertia(points: np.ndarray, k: int, restarts: int = 15) -> float:
    """Return the lowest inertia from Lloyd's algorithm over multiple k-means++ initialisations."""
    if len(np.unique(points, axis=0)) <= k:
        return 0.0
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(restarts):
        centres = rng.choice(points, 1)
        while len(centres) < k:
            _, sq_distances = find_nearest_centres(points, centres)
            centres = np.vstack(
                [centres, rng.choice(points, 1, p=sq_distances / sq_distances.sum())]
            )
        best_inertia = min(
            best_inertia, find_nearest_centres(points, lloyd(points, centres))[1].sum()
        )
    return best_inertia


def assert_good_clusters(
    pdf: pd.DataFrame, features: Sequence[str], cluster_col: str, k: int
) -> None:
    """Assert that exactly the complete rows are clustered, consistently and within 5% of the best inertia."""
    is_complete = pdf[list(features)].notna().all(axis=1)
    assert (pdf[cluster_col].notna() == is_complete).all()
    clustered_pdf = pdf[is_complete]
    if clustered_pdf.empty:
        return
    assert set(clustered_pdf[cluster_col]) <= set(range(k))
    assert (clustered_pdf.groupby(list(features))[cluster_col].nunique() == 1).all()
    points = get_complete_points(clustered_pdf, features)
    assigned_centres = (
        clustered_pdf.groupby(cluster_col)[list(features)]
        .transform("mean")
        .to_numpy(dtype=float)
    )
    sq_distances = np.square(points - assigned_centres).sum(axis=1)
    assert (
        sq_distances
        <= find_nearest_centres(points, np.unique(assigned_centres, axis=0))[1] + 1e-12
    ).mean() >= 0.98
    assert sq_distances.sum() <= 1.05 * compute_best_inertia(points, k) + 1e-20


def expected_split_sizes(n: int) -> dict[str, int]:
    """Return the train, validation and test sizes for ``n`` rows, omitting empty splits."""
    n_train_val = math.floor(0.8 * n)
    n_train = math.floor(0.7 * n_train_val)
    return {
        name: size
        for name, size in {
            "train": n_train,
            "validate": n_train_val - n_train,
            "test": n - n_train_val,
        }.items()
        if size
    }


def assert_near_quantile(
    estimate: float, values: np.ndarray, q: float, rank_error: float
) -> None:
    """Assert that ``estimate`` is in ``values`` and its rank is within tolerance of the exact quantile's."""
    sorted_values = np.sort(values)
    min_rank = np.searchsorted(sorted_values, estimate, "left") + 1
    max_rank = np.searchsorted(sorted_values, estimate, "right")
    tolerance = rank_error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= q * len(values) <= max_rank + tolerance

"""Tests that the range join finds the same links as a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from prepwright.llm import embedding_dedup, jobs, jobs_sql
from prepwright.llm.embedding_dedup import assign_cells, link_embeddings
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    collect_multiset,
    documents,
    reference_connected_components,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_embeddings(dimensions, n_centroids):
    """Generate loose clusters, one dense cluster with a third of the rows, and exact and scaled duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(n_centroids, dimensions))
    loose_vectors = centroids[rng.integers(n_centroids, size=400)] + rng.normal(
        0, 0.27, (400, dimensions)
    )
    vectors = np.vstack(
        [
            loose_vectors,
            centroids[0] + rng.normal(0, 0.02, (220, dimensions)),
            loose_vectors[:20],
            loose_vectors[:20] * 3,
        ]
    )
    return (
        rng.permutation(len(vectors)),
        vectors,
        rng.choice(3, len(vectors), p=[0.7, 0.2, 0.1]),
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold", "within"), [(3, 0.995, []), (48, 0.93, ["label"])]
)
def test_finds_links_across_cells_and_tiles(
    as_if_large, monkeypatch, dimensions, threshold, within
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_TILE_SIDE", 30)
    ids, vectors, labels = make_clustered_embeddings(dimensions, 40)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        (labels == labels[:, None]) | (not within)
    )
    roots = reference_connected_components(ids[np.argwhere(adjacency)].tolist())
    embeddings_df = documents(
        as_if_large, zip(ids.tolist(), vectors.tolist(), labels.tolist()), SCHEMA
    )
    expected = Counter(
        (vec_id, n - 1, roots[vec_id])
        for vec_id, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )
    assert (
        collect_multiset(
            link_embeddings(embeddings_df, threshold, within, cell_size=40)
        )
        == expected
    )


def test_points_are_assigned_only_to_cells_within_radius():
    points = np.random.default_rng(0).normal(size=(2_000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    _, assignments = assign_cells(points, points[:50], radius=0.05)
    assert 1 < assignments.sum(axis=1).mean() < 1.5


@pytest.mark.parametrize(
    ("threshold", "n_links"), [(0.5, 1), (np.nextafter(0.5, 1).item(), 0)]
)
def test_cosine_threshold_is_inclusive(spark, threshold, n_links):
    embeddings_df = documents(
        spark, [(1, [2.0, 0.0, 0.0, 0.0], 1), (2, [3.0, 3.0, 3.0, 3.0], 1)], SCHEMA
    )
    assert collect_multiset(
        link_embeddings(embeddings_df, threshold, cell_size=1), "n_links"
    ) == {(n_links,): 2}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (32, [1.0, 0.0, 0.0], 1),
    ]
    singletons += [(33, [1.0, 0.0], 2), (34, [-1.0, 0.0], 1)]
    duplicates = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, -0.0], 1),
        (3, [1e-300, 0.0], 1),
        (4, [1.0, -0.0], 1),
    ]
    expected = Counter(
        [
            *((vec_id, 0, vec_id) for vec_id, _, _ in singletons),
            *((vec_id, 4, 1) for vec_id, _, _ in duplicates),
        ]
    )
    assert (
        collect_multiset(
            link_embeddings(
                documents(spark, singletons + duplicates, SCHEMA),
                0.93,
                ["label"],
                cell_size=1,
            )
        )
        == expected
    )
    assert link_embeddings(documents(spark, [], SCHEMA), 0.93, ["label"]).isEmpty()


def test_job_matches_reference_sql(spark, tmp_path):
    ids, vectors, labels = make_clustered_embeddings(64, 60)
    table = pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
            "label": labels,
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(jobs_sql.EMBEDDING_COMPONENTS, embeddings=table)
    assert_same_table(jobs.embedding_duplicates(spark, str(tmp_path)), expected)

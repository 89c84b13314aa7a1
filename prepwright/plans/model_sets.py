"""Fit k-means models on several feature sets of one table in parallel, for the customer and flower studies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from prepwright.operators.kmeans import Points, elbow_curve, fit_kmeans
from prepwright.session import run_in_parallel

# The cluster counts that an elbow curve covers.
ELBOW_K_VALUES = range(2, 12)


class ModelSpec(NamedTuple):
    features: Sequence[str]
    k: int


def with_model_clusters(
    df: DataFrame, specs: Sequence[ModelSpec], seed: int
) -> DataFrame:
    """Fit each model and add a ``model<number>_cluster`` column, numbering the models from 1."""
    models = run_in_parallel(
        df.sparkSession,
        *(partial(fit_kmeans, df, spec.features, spec.k, seed) for spec in specs),
    )
    for model_no, model in enumerate(models, start=1):
        df = model.transform(df, f"model{model_no}_cluster")
    return df


def elbow_curves(df: DataFrame, specs: Sequence[ModelSpec], seed: int) -> DataFrame:
    """Return ``(model_no, k, n_points, inertia)`` for each feature set and every k in ``ELBOW_K_VALUES``."""

    def compute_curve(model_no: int, spec: ModelSpec) -> DataFrame:
        models = dict(
            zip(ELBOW_K_VALUES, Points.of(df, spec.features).fit(ELBOW_K_VALUES, seed))
        )
        return elbow_curve(df.sparkSession, models).selectExpr(
            f"{model_no} AS model_no", "*"
        )

    steps = (
        partial(compute_curve, model_no, spec)
        for model_no, spec in enumerate(specs, start=1)
    )
    return reduce(DataFrame.union, run_in_parallel(df.sparkSession, *steps))

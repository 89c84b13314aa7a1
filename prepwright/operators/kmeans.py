"""Euclidean k-means (Lloyd, 1982) that fits multiple models in shared passes over the data.

MLlib needs a separate fit for each restart or point on an elbow curve, and does not accept initial
centres. Here one scan summarises all points into a bounded number of cells, and tasks run every trial
of every model on that summary. Trials with cells that span cluster boundaries are then refined on the
full data. Each pass updates all unconverged trials, skips points with stable assignments and returns
only per-cluster sums. The trial with the lowest inertia over all points is selected.

When the summary is coarse, as with many features, centres may drift in one direction for dozens of
passes. To speed up convergence, each pass also evaluates extrapolated centres and keeps the best candidate.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.functions.distance import with_nearest_centre
from prepwright.functions.labels import recode
from prepwright.functions.sql_text import (
    quote_identifiers,
    json_literal,
    double,
    parse_expressions,
    join_identifiers,
    quote_identifier,
    total,
)
from prepwright.operators.cluster_totals import (
    Centres,
    cluster_totals,
    partition_points,
    build_point_blocks,
)
from prepwright.operators.columns import drop_missing_rows
from prepwright.operators.joins import SideTable
from prepwright.operators.sampling import SEED
from prepwright.operators.seeding import (
    MAX_ITERATIONS,
    SearchConfig,
    comparable,
    fit_trials_on_summaries,
)
from prepwright.operators.task_rows import small_arrow_batches
from prepwright.sources.scratch import checkpoint_to_parquet, create_local_df

# How far to extrapolate candidate centres past the cluster means, in multiples of their last update.
LEAPS = (1.0, 3.0)
# Elbow scores are rounded to this many decimals so that mathematically equal ones, such as the endpoints, tie.
ELBOW_DIGITS = 9


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centres over named features. A cluster's ID is the index of its centre.

    Models returned by ``Points.fit`` also record their training point count and inertia.
    """

    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]
    n_points: int | None = field(default=None, compare=False)
    inertia: float | None = field(default=None, compare=False)

    @classmethod
    def of(
        cls, features: Sequence[str], centres: Sequence[Sequence[float]]
    ) -> KMeansModel:
        if any(len(centre) != len(features) for centre in centres):
            raise ValueError(
                f"Every centre needs one coordinate for each of {list(features)}"
            )
        return cls(
            tuple(features), tuple(tuple(map(float, centre)) for centre in centres)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> KMeansModel:
        """Load a model from a table with ``cluster_id`` and a ``centre_<feature>`` column per feature."""
        centre_cols = [name for name in table.columns if name.startswith("centre_")]
        rows = sorted(
            table.selectExpr("cluster_id", *quote_identifiers(centre_cols)).collect()
        )
        return cls.of(
            [name.removeprefix("centre_") for name in centre_cols],
            [row[1:] for row in rows],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return centres_table(spark, [self]).drop("model_no")

    def centres_column(self) -> Column:
        return json_literal(json.dumps(self.centres), "array<array<double>>")

    def transform(
        self, df: DataFrame, cluster: str = "cluster_id", distance: str | None = None
    ) -> DataFrame:
        """Add each row's cluster ID and, optionally, its squared distance. Both are null if a feature is missing."""
        with_centres_df = df.withColumn("_centres", self.centres_column())
        return with_nearest_centre(
            with_centres_df,
            self.features,
            "_centres",
            max(len(self.centres), 1),
            cluster,
            distance,
        )


def centres_table(spark: SparkSession, models: Sequence[KMeansModel]) -> DataFrame:
    """Return ``(model_no, cluster_id, centre_<feature>...)`` for models that share the same features."""
    rows = [
        (i, j, *centre)
        for i, model in enumerate(models)
        for j, centre in enumerate(model.centres)
    ]
    centre_schema = ", ".join(
        f"{quote_identifier(f'centre_{name}')} double" for name in models[0].features
    )
    return create_local_df(
        spark, rows, f"model_no int, cluster_id int, {centre_schema}"
    )


@dataclass(frozen=True)
class _IterationResult:
    """Result of one iteration: the cluster ``means``, the current inertia, and its reduction from moving to them."""

    means: np.ndarray
    inertia: float
    gain: float

    @classmethod
    def of(cls, centres: np.ndarray, totals: np.ndarray) -> _IterationResult:
        weights, sums = totals[:, :1], totals[:, 2:]
        centres = centres.reshape(sums.shape)
        means = np.divide(sums, weights, out=centres.copy(), where=weights > 0)
        # Floating-point differences caused by summation order must not count as movement.
        rms_distances = np.sqrt(totals[:, 1:2] / np.maximum(weights, 1))
        has_moved = (
            np.abs(means - centres) > 1e-13 * (np.abs(centres) + rms_distances)
        ).any(axis=1, keepdims=True)
        means = np.where(has_moved, means, centres)
        return cls(means, totals[:, 1].sum(), (weights * (means - centres) ** 2).sum())

    @property
    def inertia_after(self) -> float:
        return comparable(self.inertia - self.gain)


@dataclass(frozen=True)
class Points:
    """Rows with no missing features, represented as weighted points ``(group, x0, x1, ..., weight)``."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> Points:
        """Deduplicate rows into weighted points and checkpoint them for iterative fitting."""
        complete_df = drop_missing_rows(df, features)
        counts_df = complete_df.groupBy(*quote_identifiers([*by, *features])).agg(
            F.expr("count(*) AS _weight")
        )
        points_df = _as_points(counts_df, features, by, "_weight")
        return cls(
            checkpoint_to_parquet(partition_points(points_df) if by else points_df),
            tuple(features),
        )

    @classmethod
    def scan(cls, df: DataFrame, features: Sequence[str]) -> Points:
        """Build points for a single pass, without deduplicating or checkpointing."""
        return cls(
            _as_points(drop_missing_rows(df, features), features, (), "1L"),
            tuple(features),
        )

    @property
    def axes(self) -> list[str]:
        return [f"x{i}" for i in range(len(self.features))]

    @cached_property
    def blocks(self) -> DataFrame:
        """The points in the block format read by each pass, materialised on first access."""
        return build_point_blocks(self.rows, self.axes)

    def fit(
        self,
        sizes: Sequence[int],
        seed: int = SEED,
        effort: SearchConfig = SearchConfig(),
    ) -> list[KMeansModel]:
        """Fit one model per cluster count in ``sizes``, each with its own random initialisations.

        Cluster IDs follow the sort order of the centres. Empty input yields models with no centres.
        """
        trials = self.fit_tries(sizes, seed, effort)
        worst_to_best = sorted(
            trials,
            key=lambda trial_id: (comparable(trials[trial_id].inertia), trial_id),
            reverse=True,
        )
        best_models = {
            trial_id // effort.tries: trials[trial_id] for trial_id in worst_to_best
        }
        return [
            best_models.get(i, KMeansModel(self.features, (), 0, 0.0))
            for i in range(len(sizes))
        ]

    def fit_tries(
        self,
        sizes: Sequence[int],
        seed: int = SEED,
        effort: SearchConfig = SearchConfig(),
    ) -> dict[int, KMeansModel]:
        """Return models by trial ID, converged on all points. Only the first of any duplicate trials is kept."""
        with small_arrow_batches(self.rows.sparkSession):
            summary_fits = fit_trials_on_summaries(
                self.rows, self.axes, sizes, seed, effort, n_tasks=len(sizes)
            ).collect()
        initial_centres = {
            (row.group, row.model_no): np.array(row.centres)
            for row in summary_fits
            if not row.is_exact
        }
        refined_centres = self._converge(
            initial_centres, effort.tolerance, effort.max_passes, LEAPS
        )
        results = self._steps(refined_centres) if refined_centres else {}
        trials = {}
        for group, trial_id, centres, n_points, inertia, is_exact in summary_fits:
            if not is_exact:
                centres = sorted(refined_centres[group, trial_id].tolist())
                inertia = float(results[group, trial_id].inertia)
            trials[trial_id] = replace(
                KMeansModel.of(self.features, centres),
                n_points=n_points,
                inertia=inertia,
            )
        return trials

    def refit(
        self, start: KMeansModel, max_passes: int = MAX_ITERATIONS
    ) -> KMeansModel:
        """Iterate from ``start`` until convergence. Cluster IDs are preserved and empty clusters keep their centres."""
        [centres] = self._converge(
            {("", 0): np.array(start.centres)}, 0.0, max_passes
        ).values()
        return KMeansModel.of(self.features, centres)

    def measure(self, models: Sequence[KMeansModel]) -> DataFrame:
        """Return the centre, ``n_points``, ``inertia`` and ``mean_<feature>`` columns per model and cluster."""
        clusters_df = centres_table(self.rows.sparkSession, models)
        n_clusters = sum(len(m.centres) for m in models)
        totals = SideTable.counted(
            self._cluster_sums(models), n_clusters, 8 * len(self.axes)
        )
        return totals.attach_to(clusters_df, ["model_no", "cluster_id"]).selectExpr(
            *quote_identifiers(clusters_df.columns),
            "coalesce(n_points, 0) AS n_points",
            "coalesce(inertia, 0) AS inertia",
            *(
                f"sums[{i}] / n_points AS {quote_identifier(f'mean_{name}')}"
                for i, name in enumerate(self.features)
            ),
        )

    def _cluster_sums(self, models: Sequence[KMeansModel]) -> DataFrame:
        """Return ``(model_no, cluster_id, n_points, inertia, sums)`` for non-empty clusters."""
        models_json = json.dumps(
            [
                {"model_no": model_no, "centres": model.centres}
                for model_no, model in enumerate(models)
            ]
        )
        exploded_models = F.inline(
            json_literal(
                models_json,
                "array<struct<model_no: int, centres: array<array<double>>>>",
            )
        )
        with_centres_df = self.rows.select("*", exploded_models)
        max_centres = max(1, *(len(model.centres) for model in models))
        sums_sql = ", ".join(f"sum(weight * {axis})" for axis in self.axes)
        agg_exprs = (
            "sum(weight) AS n_points",
            "sum(weight * squared_distance) AS inertia",
            f"array({sums_sql}) AS sums",
        )
        assigned_df = with_nearest_centre(
            with_centres_df, self.axes, "centres", max_centres
        )
        return assigned_df.groupBy("model_no", "cluster_id").agg(
            *parse_expressions(*agg_exprs)
        )

    def _steps(self, centres: Centres) -> dict[tuple[str, int], _IterationResult]:
        totals = cluster_totals(self.blocks, self.axes, centres)
        return {
            model_key: _IterationResult.of(values, totals[model_key])
            for model_key, values in centres.items()
        }

    def _converge(
        self,
        start: Centres,
        tolerance: float,
        max_passes: int,
        extrapolation_factors: Sequence[float] = (),
    ) -> Centres:
        """Iterate to convergence. The standard Lloyd update is always a candidate, so no pass does worse than it."""
        centres = dict(start)
        n_candidates = 1 + len(extrapolation_factors)
        pending = {model_key: [values] for model_key, values in start.items()}
        for _ in range(max_passes):
            if not pending:
                break
            results = self._steps(
                {
                    (group, model_no * n_candidates + i): values
                    for (group, model_no), candidates in pending.items()
                    for i, values in enumerate(candidates)
                }
            )
            evaluated, pending = pending, {}
            for (group, model_no), candidates in evaluated.items():
                candidate_results = (
                    results[group, model_no * n_candidates + i]
                    for i in range(len(candidates))
                )
                best = min(candidate_results, key=attrgetter("inertia_after"))
                if best.gain > tolerance * best.inertia:
                    shift = best.means - centres[group, model_no]
                    pending[group, model_no] = [
                        best.means,
                        *(
                            best.means + factor * shift
                            for factor in extrapolation_factors
                        ),
                    ]
                centres[group, model_no] = best.means
        return centres


def group_key(by: Sequence[str]) -> str:
    """Return a SQL expression that serialises the ``by`` columns into a single string key."""
    return f"to_json(struct({join_identifiers(by)}))" if by else "''"


def _as_points(
    df: DataFrame, features: Sequence[str], by: Sequence[str], weight: str
) -> DataFrame:
    coordinate_exprs = (
        f"double({quote_identifier(name)}) AS x{i}" for i, name in enumerate(features)
    )
    return df.selectExpr(
        f"{group_key(by)} AS group", *coordinate_exprs, f"{weight} AS weight"
    )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = SEED,
    effort: SearchConfig = SearchConfig(),
) -> KMeansModel:
    """Fit ``k`` clusters. Features are not scaled, so scale them first if their units differ."""
    [model] = Points.of(df, features).fit([k], seed, effort)
    return model


def elbow_curve(spark: SparkSession, models: Mapping[int, KMeansModel]) -> DataFrame:
    """Return ``(k, n_points, inertia)`` for each fitted model."""
    rows = [(k, model.n_points, model.inertia) for k, model in models.items()]
    return create_local_df(spark, rows, "k int, n_points bigint, inertia double")


def find_elbow(inertias: Mapping[int, float]) -> int:
    """Return the k furthest below the straight line between the curve's endpoints (Satopaa et al., 2011).

    Inertia is log-scaled so that the large drops at small k do not hide a later elbow. If any k has
    zero inertia, the smallest such k is returned. A curve with no elbow yields its first k.
    """
    k_values = sorted(inertias)
    if min(inertias.values()) == 0:
        return min(k_values, key=inertias.get)
    min_k, max_k = k_values[0], k_values[-1]
    slope = math.log(inertias[max_k] / inertias[min_k]) / max(max_k - min_k, 1)
    return min(
        k_values,
        key=lambda k: round(
            math.log(inertias[k] / inertias[min_k]) - slope * (k - min_k), ELBOW_DIGITS
        ),
    )


def silhouettes(points: Points, model: KMeansModel) -> DataFrame:
    """Return ``(cluster_id, n_points, mean_silhouette, overall_silhouette)`` using squared distances (Rousseeuw, 1987).

    A point's mean squared distance to a cluster is its squared distance to that cluster's mean plus
    the cluster's variance, so two scans replace a pairwise comparison. A point in a singleton
    cluster scores 0. Scores are null if there are fewer than two non-empty clusters.
    """
    spark = points.rows.sparkSession
    cluster_stats = points.measure([model]).collect()
    sizes_df = create_local_df(
        spark,
        [(row.cluster_id, row.n_points) for row in cluster_stats],
        "cluster_id int, n_points bigint",
    )
    intra_cases, inter_exprs = [], []
    for row in (row for row in cluster_stats if row.n_points):
        mean = [row[f"mean_{name}"] for name in points.features]
        variance = max(
            row.inertia / row.n_points
            - math.dist(mean, model.centres[row.cluster_id]) ** 2,
            0,
        )
        distance_expr = total(
            [
                double(variance),
                *(f"pow({x} - {double(m)}, 2)" for x, m in zip(points.axes, mean)),
            ]
        )
        intra_cases.append(
            f"WHEN {row.cluster_id} THEN try_divide({distance_expr} * {row.n_points}, {row.n_points - 1})"
        )
        inter_exprs.append(f"IF(cluster_id = {row.cluster_id}, NULL, {distance_expr})")
    if len(intra_cases) < 2:
        return sizes_df.selectExpr(
            "*", "double(NULL) AS mean_silhouette", "double(NULL) AS overall_silhouette"
        )
    assigned_df = KMeansModel.of(points.axes, model.centres).transform(points.rows)
    distances_df = assigned_df.selectExpr(
        "*",
        f"CASE cluster_id {' '.join(intra_cases)} END AS a",
        f"least({', '.join(inter_exprs)}) AS b",
    )
    sums_df = distances_df.groupBy("cluster_id").agg(
        F.expr("sum(weight * IF(a IS NULL, 0, (b - a) / greatest(a, b))) AS sum")
    )
    sums_by_cluster = dict(sums_df.collect())
    overall_silhouette = sum(sums_by_cluster.values()) / sum(
        row.n_points for row in cluster_stats
    )
    mean_silhouette = (
        recode("cluster_id", sums_by_cluster) / F.nullifzero("n_points")
    ).alias("mean_silhouette")
    return sizes_df.select(
        "*", mean_silhouette, F.lit(overall_silhouette).alias("overall_silhouette")
    )


def clusters_by_label(df: DataFrame, model: KMeansModel, label: str) -> DataFrame:
    """Cross-tabulate known classes and clusters, with one row per combination, including empty ones.

    Returns ``(label, cluster_id, <label>_total, n_rows, mean_<feature>..., centre_<feature>...)``.
    """
    keys = [label, "cluster_id"]
    mean_cols = [quote_identifier(f"mean_{name}") for name in model.features]
    agg_exprs = parse_expressions(
        "count(*) AS n_rows",
        *(
            f"avg({quote_identifier(f)}) AS {m}"
            for f, m in zip(model.features, mean_cols)
        ),
    )
    assigned_df = model.transform(drop_missing_rows(df, [label, *model.features]))
    observed_stats = SideTable.of(
        assigned_df.groupBy(*quote_identifiers(keys)).agg(*agg_exprs)
    )
    class_totals_df = observed_stats.rows.groupBy(quote_identifier(label)).agg(
        F.sum("n_rows").alias(f"{label}_total")
    )
    grid_df = class_totals_df.select(
        "*", F.posexplode(model.centres_column()).alias("cluster_id", "_centre")
    )
    centre_exprs = (
        f"_centre[{i}] AS {quote_identifier(f'centre_{name}')}"
        for i, name in enumerate(model.features)
    )
    return observed_stats.attach_to(grid_df, keys).selectExpr(
        *quote_identifiers([*keys, f"{label}_total"]),
        "coalesce(n_rows, 0) AS n_rows",
        *mean_cols,
        *centre_exprs,
    )

"""Per-group k-means models and elbow curves for any number of groups, with the centres kept in a table throughout.

All groups are summarised and fitted on their summaries in the same few stages, each within a single task.
For most groups this completes the fit. If a group is too large for an exact summary, its trials continue
with Lloyd iterations: each joins their centres to the group's point blocks and aggregates the next centres.
The cluster counts of an elbow curve share the summaries and the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepwright.functions.distance import with_nearest_centre
from prepwright.functions.sizes import FIELD_BYTES
from prepwright.functions.sql_text import (
    quote_identifiers,
    parse_expressions,
    join_identifiers,
    total,
)
from prepwright.operators.cluster_totals import PointBlock, build_point_blocks
from prepwright.operators.columns import select_columns
from prepwright.operators.joins import SideTable
from prepwright.operators.kmeans import ELBOW_DIGITS, Points, group_key
from prepwright.operators.sampling import SEED
from prepwright.operators.seeding import SearchConfig, fit_trials_on_summaries
from prepwright.operators.task_rows import map_rows, iter_rows, small_arrow_batches
from prepwright.session import get_shuffle_partitions
from prepwright.sources.scratch import checkpoint_to_parquet

MODEL_COLUMNS = ("group", "model_no", "centres", "n_points", "inertia")


@dataclass(frozen=True)
class GroupModels:
    """Per-group k-means models, with one ``(group, centres, n_points, inertia)`` row per group in ``table``.

    ``group`` holds the ``by`` columns as JSON. A group has at most ``k`` clusters, numbered in the sort
    order of their centres. Persist the table to apply the models in a later run.
    """

    table: DataFrame
    features: Sequence[str]
    k: int
    by: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        k: int,
        by: Sequence[str],
        seed: int = SEED,
        effort: SearchConfig = SearchConfig(),
    ) -> GroupModels:
        """Fit ``k`` clusters on each group's complete rows. Null keys form their own group."""
        with small_arrow_batches(df.sparkSession):
            models_df = _fit_best_models(Points.of(df, features, by), [k], seed, effort)
            return cls(checkpoint_to_parquet(models_df.drop("k")), features, k, by)

    def transform(
        self, df: DataFrame, cluster: str = "cluster_id", distance: str | None = None
    ) -> DataFrame:
        """Add each row's cluster and optionally its squared distance; null if a feature or the model is missing."""
        centres_df = self.table.selectExpr("group AS _group", "centres AS _centres")
        models = SideTable.counted(
            centres_df, centres_df.count(), _estimate_model_bytes(self.k, self.features)
        )
        joined_df = models.attach_to(
            df.selectExpr("*", f"{group_key(self.by)} AS _group"),
            ["_group"],
            match_nulls=False,
        )
        return with_nearest_centre(
            joined_df.drop("_group"),
            self.features,
            "_centres",
            self.k,
            cluster,
            distance,
        )


@dataclass(frozen=True)
class GroupElbows:
    """Per-group elbow curves. ``table`` has a ``(group, k, centres, n_points, inertia, is_chosen)`` row per group and k.

    ``is_chosen`` marks each group's elbow, as in ``kmeans.find_elbow``. ``by`` is the schema of the grouping columns.
    """

    table: DataFrame
    features: Sequence[str]
    sizes: Sequence[int]
    by: StructType

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        sizes: Sequence[int],
        by: Sequence[str],
        seed: int = SEED,
        effort: SearchConfig = SearchConfig(),
    ) -> GroupElbows:
        """Fit a model for every cluster count in ``sizes`` on each group's complete rows.

        Null keys form their own group, and a group with no complete rows has no curve. Inertia is 0
        when there are no more distinct points than clusters.
        """
        sizes = sorted(set(sizes))
        with small_arrow_batches(df.sparkSession):
            models_df = _fit_best_models(
                Points.of(df, features, by), sizes, seed, effort
            )
            return cls(
                checkpoint_to_parquet(with_elbow_flag(models_df, ["group"])),
                features,
                sizes,
                select_columns(df, by).schema,
            )

    def curves(self) -> DataFrame:
        """Return the grouping columns with ``k``, ``n_points``, ``inertia`` and ``is_chosen``."""
        parsed_df = self.table.withColumn("group", F.from_json("group", self.by))
        return parsed_df.select("group.*", "k", "n_points", "inertia", "is_chosen")

    def chosen(self) -> GroupModels:
        """Return the model at each group's elbow."""
        table = self.table.filter("is_chosen").drop("k", "is_chosen")
        return GroupModels(table, self.features, max(self.sizes), self.by.names)


def with_elbow_flag(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``is_chosen`` to each group's ``(k, inertia)`` curve, marking the k that ``kmeans.find_elbow`` selects."""
    partition_by = f"PARTITION BY {join_identifiers(by)}"
    first, last = (
        f"{agg}(struct(k, inertia)) OVER ({partition_by}) AS _{agg}"
        for agg in ("min", "max")
    )
    slope = "(ln(_max.inertia) - ln(_min.inertia)) / greatest(_max.k - _min.k, 1)"
    # ln(0) is null and nulls sort first, so an inertia of 0 ranks first.
    residual = f"round(ln(inertia) - ln(_min.inertia) - coalesce({slope}, 0) * (k - _min.k), {ELBOW_DIGITS})"
    is_chosen = (
        f"row_number() OVER ({partition_by} ORDER BY {residual}, k) = 1 AS is_chosen"
    )
    return curves.selectExpr("*", first, last).selectExpr(
        *quote_identifiers(curves.columns), is_chosen
    )


def cluster_within_groups(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    by: Sequence[str],
    seed: int = SEED,
    effort: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Add ``cluster_id`` from a model of ``k`` clusters fitted separately on each group."""
    return GroupModels.fit(df, features, k, by, seed, effort).transform(df)


def _estimate_model_bytes(k: int, features: Sequence[str]) -> int:
    return FIELD_BYTES * (2 + k * (1 + len(features)))


def _fit_best_models(
    points: Points, sizes: Sequence[int], seed: int, effort: SearchConfig
) -> DataFrame:
    """Return ``(group, k, centres, n_points, inertia)`` for the best trial per group and distinct k in ``sizes``."""
    n_partitions = get_shuffle_partitions(points.rows.sparkSession)
    trials_df = checkpoint_to_parquet(
        fit_trials_on_summaries(
            points.rows, points.axes, sizes, seed, effort, n_partitions
        )
    )
    finished_df = trials_df.filter("is_exact").select(*MODEL_COLUMNS)
    active_df = trials_df.filter("NOT is_exact")
    if n_active := active_df.count():
        finished_df = finished_df.union(
            _iterate_until_converged(points, active_df, n_active, max(sizes), effort)
        )
    # Round to 12 significant digits so that equally good models tie regardless of summation order.
    sort_key = "struct(double(format_string('%.11e', inertia)), model_no)"
    best_model = F.expr(
        f"min_by(struct(sort_array(centres) AS centres, n_points, inertia), {sort_key}) AS best"
    )
    return (
        finished_df.groupBy("group", F.size("centres").alias("k"))
        .agg(best_model)
        .select("group", "k", "best.*")
    )


def _iterate_until_converged(
    points: Points,
    active_df: DataFrame,
    n_trials: int,
    max_k: int,
    effort: SearchConfig,
) -> DataFrame:
    """Iterate each trial until convergence or ``max_passes``. One extra pass computes the final centres' inertia."""

    def attach_models(df: DataFrame, trials_df: DataFrame, n_rows: int) -> DataFrame:
        grouped_df = trials_df.groupBy("group").agg(
            F.expr("collect_list(struct(model_no, centres)) AS models")
        )
        models = SideTable.counted(
            grouped_df, n_rows, _estimate_model_bytes(max_k, points.axes)
        )
        return models.attach_to(
            df, ["group"], "inner", match_nulls=False, keys_from=points.rows
        )

    blocks_df = build_point_blocks(
        attach_models(points.rows, active_df, n_trials).drop("models"), points.axes
    )
    is_improving = F.col("gain") > max(effort.tolerance, 1e-15) * (
        F.col("inertia") + F.col("gain")
    )
    converged_dfs, n_active = [], n_trials
    while n_active and len(converged_dfs) < effort.max_passes:
        updated_df = checkpoint_to_parquet(
            _update_centres(attach_models(blocks_df, active_df, n_active), points.axes)
        )
        converged_dfs.append(updated_df.filter(~is_improving))
        active_df = updated_df.filter(is_improving)
        n_active = active_df.count()
    final_df = reduce(
        DataFrame.union,
        (
            df.select("group", "model_no", "centres")
            for df in (*converged_dfs, active_df)
        ),
    )
    evaluated_df = _update_centres(
        attach_models(blocks_df, final_df, n_trials), points.axes
    )
    return evaluated_df.selectExpr(
        "group",
        "model_no",
        "old_centres AS centres",
        "n_points",
        "old_inertia AS inertia",
    )


def _update_centres(blocks_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Run one Lloyd iteration per attached model, returning its old and new centres and inertia reduction (``gain``)."""
    stat_cols = ["weight", "inertia", *axes]
    centre_cols = [f"old_{axis}" for axis in axes]
    schema = ", ".join(
        [
            "group string, model_no int, cluster_id int",
            *(f"{c} double" for c in (*centre_cols, *stat_cols)),
        ]
    )
    grouped = map_rows(
        blocks_df, partial(_compute_block_totals, n_axes=len(axes)), schema
    ).groupBy("group", "model_no", "cluster_id")
    clusters_df = grouped.agg(
        *parse_expressions(
            *(f"max({c}) AS {c}" for c in centre_cols),
            *(f"sum({c}) AS {c}" for c in stat_cols),
        )
    )
    mean_exprs = [f"IF(weight > 0, {axis} / weight, old_{axis})" for axis in axes]
    gain = f"sum(weight * {total([f'pow({new} - {old}, 2)' for new, old in zip(mean_exprs, centre_cols)])})"
    centre_struct = f"struct(cluster_id, array({', '.join(centre_cols)}) AS old, array({', '.join(mean_exprs)}) AS new)"
    metric_exprs = (
        "bigint(sum(weight)) AS n_points",
        "sum(inertia) AS old_inertia",
        f"{gain} AS gain",
    )
    sorted_centres = f"sort_array(collect_list({centre_struct})) AS places"
    models_df = clusters_df.groupBy("group", "model_no").agg(
        *parse_expressions(sorted_centres, *metric_exprs)
    )
    return models_df.selectExpr(
        "* EXCEPT (places)",
        "places.old AS old_centres",
        "places.new AS centres",
        "old_inertia - gain AS inertia",
    )


def _compute_block_totals(
    batches: Iterator[pa.RecordBatch], n_axes: int
) -> Iterator[tuple]:
    for row in iter_rows(batches):
        block = PointBlock.from_row(row, n_axes)
        for model in row["models"]:
            centres = np.array(model["centres"])
            for cluster_id, values in enumerate(
                np.hstack([centres, block.totals(centres)]).tolist()
            ):
                yield row["group"], model["model_no"], cluster_id, *values

"""Split, encode and scale any keyed table into model-ready tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from prepwright.operators.columns import drop_columns
from prepwright.operators.features import MinMaxScaling, OneHotEncoding
from prepwright.operators.levels import LevelIndex, fit_encoding
from prepwright.operators.profile import continuous_columns
from prepwright.operators.sampling import SEED, separate_splits, with_split
from prepwright.session import run_in_parallel
from prepwright.sources.stored import store


@dataclass(frozen=True)
class FeaturePipeline:
    """One-hot encoding for categorical features and min-max scaling for continuous numeric features.

    A feature with too many levels for one column per level gets a single index column instead.
    """

    encodings: Mapping[str, OneHotEncoding | LevelIndex]
    scaling: MinMaxScaling

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> FeaturePipeline:
        scaling, continuous_cols, *encodings = run_in_parallel(
            train_df.sparkSession,
            lambda: MinMaxScaling.fit(train_df, numeric_cols),
            lambda: {
                row.column_name
                for row in continuous_columns(train_df, numeric_cols).collect()
            },
            *(partial(fit_encoding, train_df, name) for name in categorical_cols),
        )
        ranges = {
            name: bounds
            for name, bounds in scaling.ranges.items()
            if name in continuous_cols
        }
        return cls(dict(zip(categorical_cols, encodings)), MinMaxScaling(ranges))

    @property
    def inputs(self) -> list[str]:
        """The raw features that are encoded or scaled."""
        return [*self.encodings, *self.scaling.ranges]

    def transform(self, df: DataFrame) -> DataFrame:
        for encoding in self.encodings.values():
            df = encoding.transform(df)
        return self.scaling.transform(df)


def prepare_table(
    df: DataFrame,
    key_cols: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    output: str,
    name: str,
    seed: int = SEED,
    raw_cols: Sequence[str] | None = None,
) -> tuple[DataFrame, FeaturePipeline]:
    """Split the rows, fit the pipeline on the training split only, and write each split with and without raw features.

    Writes ``<name>_splits`` and ``<name>_model_splits``, both partitioned by ``split``. The latter omits
    ``raw_cols``, by default the encoded or scaled inputs. Returns ``<name>_splits`` and the fitted pipeline.
    """
    split_df = with_split(df, key_cols, seed=seed)
    pipeline = FeaturePipeline.fit(
        separate_splits(split_df)[0], numeric_cols, categorical_cols
    )
    prepared_df = pipeline.transform(split_df)
    model_input_df = drop_columns(
        prepared_df, pipeline.inputs if raw_cols is None else raw_cols
    )
    stored_df, _ = run_in_parallel(
        df.sparkSession,
        lambda: store(prepared_df, output, f"{name}_splits", ["split"]),
        lambda: store(model_input_df, output, f"{name}_model_splits", ["split"]),
    )
    return stored_df, pipeline

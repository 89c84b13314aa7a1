"""Property cleaning jobs: filter to single units, drop sparse columns and rows, trim outliers, and split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from prepwright.functions.missing import missing_count, nan_to_null
from prepwright.functions.sql_text import double, text
from prepwright.operators.columns import exclude_values, select_columns
from prepwright.operators.ordering import build_trim_filter, trim_tails, with_position
from prepwright.operators.profile import column_info
from prepwright.operators.pruning import (
    MissingCounts,
    keep_dense_rows,
    prune_missing,
    sweep_missing_thresholds,
)
from prepwright.operators.sampling import (
    COPY_NO,
    SEED,
    DuplicateCounts,
    SplitThresholds,
    SplitFractions,
    separate_splits,
    with_split,
)
from prepwright.plans.extract import LABELS, property_extract
from prepwright.session import run_in_parallel
from prepwright.sources.catalog import PREDICTIONS, PROPERTIES, Source, load
from prepwright.sources.scratch import create_local_df
from prepwright.sources.stored import store

# The unit counts of multi-family buildings.
MULTI_FAMILY_UNITS = (2, 3, 4)

# Minimum fraction of non-missing values per column or row, for general wrangling and for the error study.
WRANGLE_REQUIRED_SHARE = 0.75
STUDY_REQUIRED_SHARE = 0.8

# Fraction of rows trimmed from each tail when sorted by assessed value.
TRIM_FRACTION = 0.005
TRIM_ORDER = ("taxvaluedollarcnt", "id", "logerror")

# Columns used for exploratory analysis in the error study.
EXPLORED_COLUMNS = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "fips",
    "yearbuilt",
    "taxvaluedollarcnt",
    "logerror",
    "fullbathcnt",
)


def exclude_multi_family(df: DataFrame) -> DataFrame:
    """Filter out multi-family buildings, keeping properties with an unknown unit count."""
    return exclude_values(df, "unitcnt", MULTI_FAMILY_UNITS)


@dataclass(frozen=True)
class StudyTable:
    """The cleaned and split extract. ``rows`` includes COPY_NO and all EXPLORED_COLUMNS, even sparse ones."""

    rows: DataFrame
    dense_columns: Sequence[str]

    @classmethod
    def prepare(
        cls,
        extract: DataFrame,
        column_share: float,
        row_share: float,
        trim_fraction: float,
        seed: int,
        explored_only: bool = False,
    ) -> StudyTable:
        """Keep single units, prune sparse data, trim both tails of assessed value, and split.

        The sort keys are materialized once, and all four trim and split thresholds are computed on that
        narrow table. The full rows then only need to be filtered and labelled.
        """
        homes = exclude_multi_family(extract)
        dense_columns = MissingCounts.of(homes, LABELS).dense_columns(column_share)
        output_columns = [
            *LABELS,
            *(() if explored_only else dense_columns),
            *EXPLORED_COLUMNS,
        ]
        pruned_df = select_columns(
            keep_dense_rows(homes, row_share, dense_columns), output_columns
        )
        # Rows for the same listing differ only in logerror, so adding COPY_NO makes the sort key unique.
        duplicate_counts = DuplicateCounts.of(select_columns(pruned_df, TRIM_ORDER))
        sort_columns = [*TRIM_ORDER, COPY_NO]
        keys_df = duplicate_counts.numbered()
        trim_filter = build_trim_filter(
            keys_df, sort_columns, trim_fraction, duplicate_counts.n_rows
        )
        split_thresholds = SplitThresholds.find(
            keys_df.filter(trim_filter), sort_columns, seed
        )
        return cls(
            split_thresholds.label(
                duplicate_counts.number(pruned_df).filter(trim_filter)
            ),
            dense_columns,
        )


def build_train_homes(
    extract: DataFrame,
    column_share: float,
    row_share: float,
    trim_fraction: float,
    seed: int,
) -> DataFrame:
    """Return the study's training split with LABELS and EXPLORED_COLUMNS."""
    study = StudyTable.prepare(
        extract, column_share, row_share, trim_fraction, seed, explored_only=True
    )
    return separate_splits(study.rows)[0]


def property_wrangle(
    spark: SparkSession,
    source: Source,
    *,
    column_share: float = WRANGLE_REQUIRED_SHARE,
    row_share: float = WRANGLE_REQUIRED_SHARE,
    cache: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the extract's single-unit homes without sparse columns and rows, and count missing values per row."""
    homes = exclude_multi_family(property_extract(spark, source, cache=cache))
    dense_columns = MissingCounts.of(homes, LABELS).dense_columns(column_share)
    dense_df = keep_dense_rows(homes, row_share, dense_columns)
    store(select_columns(dense_df, [*LABELS, *dense_columns]), output, "homes")
    missing_counts_df = dense_df.withColumn(
        "n_missing", missing_count(dense_df, dense_columns)
    )
    return missing_counts_df.selectExpr(
        *LABELS, "logerror", f"{len(dense_columns)} AS n_columns", "n_missing"
    )


def property_clean_split(
    spark: SparkSession,
    source: Source,
    *,
    column_share: float = STUDY_REQUIRED_SHARE,
    row_share: float = STUDY_REQUIRED_SHARE,
    trim_fraction: float = TRIM_FRACTION,
    seed: int = SEED,
    cache: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Clean the extract, write the train, validate and test splits, and return the columns used in the study."""
    extract = property_extract(spark, source, cache=cache)
    study = StudyTable.prepare(extract, column_share, row_share, trim_fraction, seed)
    stored_df = store(
        select_columns(study.rows, [*LABELS, *study.dense_columns, "split"]),
        output,
        "home_splits",
        ["split"],
    )
    result_df = (
        stored_df if set(EXPLORED_COLUMNS) <= set(study.dense_columns) else study.rows
    )
    return select_columns(result_df, [*LABELS, *EXPLORED_COLUMNS, "split"])


def cleaning_funnel(
    spark: SparkSession,
    source: Source,
    *,
    column_share: float = STUDY_REQUIRED_SHARE,
    row_share: float = STUDY_REQUIRED_SHARE,
    trim_fraction: float = TRIM_FRACTION,
    cache: str | None = None,
) -> DataFrame:
    """Report the extract's row and column counts after each cleaning step and for each split.

    Trimming and splitting produce exact row counts, so their sizes are derived without running them.
    """
    extract = property_extract(spark, source, cache=cache)
    homes = exclude_multi_family(extract)
    n_extract, missing_counts = run_in_parallel(
        spark, extract.count, lambda: MissingCounts.of(homes, LABELS)
    )
    dense_columns = missing_counts.dense_columns(column_share)
    n_after_trim = f"(n_dense - 2 * floor({double(trim_fraction)} * n_dense))"
    train_end, validate_end = SplitFractions().ends(n_after_trim)
    stages = {
        "extract": (n_extract, missing_counts.by_column),
        "single_unit": (missing_counts.n_rows, missing_counts.by_column),
        "dense_columns": (missing_counts.n_rows, dense_columns),
        "dense_rows": ("n_dense", dense_columns),
        "trimmed": (n_after_trim, dense_columns),
        "train": (train_end, dense_columns),
        "validate": (f"{validate_end} - {train_end}", dense_columns),
        "test": (f"{n_after_trim} - {validate_end}", dense_columns),
    }
    stage_structs = ", ".join(
        f"struct({stage_no} AS stage_no, {text(stage)} AS stage, bigint({n_rows}) AS n_rows, {len(columns)} AS n_columns)"
        for stage_no, (stage, (n_rows, columns)) in enumerate(stages.items(), start=1)
    )
    dense_count_df = keep_dense_rows(homes, row_share, dense_columns).selectExpr(
        "count(*) AS n_dense"
    )
    return dense_count_df.selectExpr(f"inline(array({stage_structs}))")


def single_unit_properties(spark: SparkSession, source: Source) -> DataFrame:
    """Filter out two- to four-unit buildings, keeping properties with an unknown unit count."""
    return nan_to_null(
        select_columns(
            exclude_multi_family(load(spark, source, PROPERTIES)), [*LABELS, "unitcnt"]
        )
    )


def drop_sparse_columns(
    spark: SparkSession,
    source: Source,
    *,
    column_share: float = STUDY_REQUIRED_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Write the property table without its sparse columns, and report which columns are kept."""
    properties = load(spark, source, PROPERTIES)
    missing_counts = MissingCounts.of(properties)
    dense_columns = missing_counts.dense_columns(column_share)
    store(select_columns(properties, dense_columns), output, "dense_properties")
    report = [
        (name, column_no, n_missing, name in dense_columns)
        for column_no, (name, n_missing) in enumerate(
            missing_counts.by_column.items(), start=1
        )
    ]
    return create_local_df(
        spark,
        report,
        "column_name string, column_no int, n_missing bigint, is_kept boolean",
    )


def drop_sparse_rows(
    spark: SparkSession, source: Source, *, row_share: float = WRANGLE_REQUIRED_SHARE
) -> DataFrame:
    """Keep the properties that meet the completeness threshold across their double and string columns."""
    properties = load(spark, source, PROPERTIES)
    checked_columns = [
        name
        for name, data_type in properties.dtypes
        if data_type in ("double", "string")
    ]
    dense_df = keep_dense_rows(properties, row_share, checked_columns)
    return dense_df.select(
        *LABELS, missing_count(dense_df, checked_columns).alias("n_missing")
    )


def pruned_roll_info(
    spark: SparkSession,
    source: Source,
    *,
    column_share: float = WRANGLE_REQUIRED_SHARE,
    row_share: float = WRANGLE_REQUIRED_SHARE,
) -> DataFrame:
    """Drop sparse columns and then sparse rows from the property table, and profile the remaining columns."""
    return column_info(
        prune_missing(load(spark, source, PROPERTIES), column_share, row_share, LABELS)
    )


def missing_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many columns and rows of the property table remain at different completeness thresholds."""
    sweep = sweep_missing_thresholds(
        load(spark, source, PROPERTIES), (0.5, 0.75, 0.8, 0.95), LABELS
    )
    percent_exprs = (
        f"int(rint({axis}_share * 100)) AS {axis}_percent" for axis in ("column", "row")
    )
    return sweep.selectExpr(*percent_exprs, "n_columns", "n_rows", "kept_columns")


def sort_by_tax_value(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each property a row number in ascending order of assessed value, nulls last."""
    tax_values = nan_to_null(
        select_columns(load(spark, source, PROPERTIES), ["id", "taxvaluedollarcnt"])
    )
    return with_position(tax_values, ["taxvaluedollarcnt", "id"], "sort_no")


def trim_tax_value_tails(
    spark: SparkSession, source: Source, *, trim_fraction: float = TRIM_FRACTION
) -> DataFrame:
    """Trim the properties with the lowest and highest assessed values, by default half a percent per tail."""
    tax_values = nan_to_null(
        select_columns(load(spark, source, PROPERTIES), [*LABELS, "taxvaluedollarcnt"])
    )
    return trim_tails(tax_values, ["taxvaluedollarcnt", "id"], trim_fraction)


def split_predictions(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Split the predictions, which have no primary key, into train, validate and test sets of exact sizes."""
    return with_split(nan_to_null(load(spark, source, PREDICTIONS)), seed=seed)


JOBS = (
    property_wrangle,
    property_clean_split,
    cleaning_funnel,
    single_unit_properties,
    drop_sparse_columns,
    drop_sparse_rows,
    pruned_roll_info,
    missing_threshold_sweep,
    sort_by_tax_value,
    trim_tax_value_tails,
    split_predictions,
)

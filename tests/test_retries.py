"""Operator results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from prepwright.operators.group_kmeans import cluster_within_groups
from prepwright.operators.joins import latest_per_key, salted_join
from prepwright.operators.kmeans import fit_kmeans
from prepwright.operators.levels import LevelIndex
from prepwright.operators.ordering import trim_tails, with_average_rank, with_position
from prepwright.operators.quantiles import quantiles
from prepwright.operators.sampling import sample_rows, with_split
from prepwright.operators.two_sample import mann_whitney_test
from tests.comparing import assert_same_table

OPERATORS = {
    "join": lambda df: salted_join(
        df, df.sparkSession.range(900).selectExpr("id AS k", "-id AS y"), ["k"]
    ),
    "latest": lambda df: latest_per_key(df, ["k"], "flag"),
    "position": lambda df: with_position(df, ["x", "id"]),
    "rank": lambda df: with_average_rank(df, "k"),
    "trim": lambda df: trim_tails(df, ["k", "id"], 0.1),
    "quantiles": lambda df: quantiles(df, ["x", "id"], by=["flag"]),
    "split": lambda df: with_split(df.select("k", "flag")),
    "sample": lambda df: sample_rows(df, 50, ["id"]),
    "rank test": lambda df: mann_whitney_test(df, "x", "flag"),
    "k-means": lambda df: fit_kmeans(df, ["k", "x"], 3).to_table(df.sparkSession),
    "k-means per group": lambda df: cluster_within_groups(df, ["x"], 2, ["flag"]),
    "levels": lambda df: LevelIndex.fit(df, "x").transform(df),
}


def inject_task_failures(df):
    """Return the same rows, but make some tasks fail after partial output and reorder their rows on retry."""

    def fail_once(batches):
        context = TaskContext.get()
        for batch in batches:
            if (
                context.attemptNumber() == 0
                and context.partitionId() % 2 == context.stageId() % 2
            ):
                yield batch.slice(0, 100)
                raise RuntimeError("failure made up for the test")
            yield batch[::-1] if context.attemptNumber() else batch

    return df.mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(as_if_large, name):
    exprs = (
        "IF(id % 3 = 0, 7, id % 1000) AS k",
        "double(hash(id) % 5000) AS x",
        "id % 5 < 2 AS flag",
    )
    df = as_if_large.range(0, 30_000, 1, 4).selectExpr("id", *exprs)
    assert_same_table(OPERATORS[name](inject_task_failures(df)), OPERATORS[name](df))

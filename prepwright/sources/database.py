"""Read SQL query results from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from prepwright.sources.key_ranges import KeyRangePartitioner


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``split_columns`` maps table names to ``split_on`` values, overriding the catalog's defaults.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    fetch_size: int = 10_000
    split_columns: Mapping[str, str] = field(default_factory=dict)

    def query(
        self, spark: SparkSession, sql: str, split_on: str | None = None
    ) -> DataFrame:
        """Run ``sql`` in the database and return the result with lowercase column names.

        ``split_on`` is a comma-separated list of numeric or date columns in the result. If set, ``readers``
        connections fetch evenly sized partitions, split at quantiles of the first column. A value too
        frequent for one partition is split on the next column. Every row is read exactly once.
        """
        subquery = f"({sql}) query_result"
        predicates = None
        if split_on is not None and self.readers > 1:
            keys = [name.strip() for name in split_on.split(",")]
            partitioner = KeyRangePartitioner(
                lambda count_sql: self._read(
                    spark, f"({count_sql}) key_counts"
                ).collect(),
                subquery,
                keys,
            )
            predicates = partitioner.predicates(self.readers)
        df = self._read(spark, subquery, predicates)
        return df.toDF(*(name.lower() for name in df.columns))

    def _read(
        self, spark: SparkSession, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {
            name: str(value)
            for name, value in {"fetchsize": self.fetch_size, **self.options}.items()
        }
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=options
        )

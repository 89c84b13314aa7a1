"""A stored table that is bucketed and sorted by a key, so that joins on that key do not shuffle it.

Spark reads bucketing metadata only from its catalog. The data files and layout metadata are stored in the
table's directory, and an external table pointing to them is registered only while a read or write is planned.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from prepwright.functions.sql_text import quote_identifiers, join_identifiers, text
from prepwright.session import get_shuffle_partitions
from prepwright.sources.stored import StoredTable, TableVersion

# Captures the bucket id from a data file name.
BUCKET_ID_PATTERN = r"_(\d+)\.[^_]*$"


class BucketedTable(StoredTable):
    """A versioned table with one file per bucket. New versions use ``n_buckets`` (default: shuffle partition count)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        n_buckets: int | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self._new_buckets = n_buckets or min(get_shuffle_partitions(spark), max_buckets)

    @property
    def n_buckets(self) -> int:
        """The bucket count of the stored version, regardless of the current session's settings."""
        return self._layout()["n_buckets"]

    def read(self, parts: slice = slice(None)) -> DataFrame:
        layout = self._layout()
        key_sql = join_identifiers(self.key)
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({layout["columns"]}) USING parquet
                CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {layout["n_buckets"]} BUCKETS
                LOCATION {text(self._folder.child(self._versions[-1].name).qualified_path())}"""
            )
            return self.spark.table(table_name)

    def append(self, df: DataFrame, batch: str | int) -> None:
        raise TypeError("A bucketed table is only ever replaced as a whole")

    def _write_files(
        self, df: DataFrame, version: TableVersion, partition_by: Sequence[str]
    ) -> None:
        layout = {
            "key": self.key,
            "n_buckets": self._new_buckets,
            "columns": df.schema.toNullable().toDDL(),
        }
        self._folder.write_text(version.schema_file, json.dumps(layout))
        writer = df.repartition(self._new_buckets, *quote_identifiers(self.key)).write
        with self._catalog_name() as table_name:
            path = self._folder.child(version.name).qualified_path()
            writer.bucketBy(self._new_buckets, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=path
            )

    def _layout(self) -> dict[str, Any]:
        if not self.exists():
            raise FileNotFoundError(f"No complete table in {self._folder.path}")
        layout = json.loads(self._folder.read_text(self._versions[-1].schema_file))
        if layout["key"] != self.key:
            raise ValueError(
                f"{self.path} is bucketed by {layout['key']}, not by {self.key}"
            )
        return layout

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit, leaving its data files intact."""
        table_name = f"prepwright_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def bucket_id_sql(key: Sequence[str], n_buckets: int) -> str:
    """Return the SQL expression for the bucket id that Spark assigns to a row."""
    return f"pmod(hash({join_identifiers(key)}), {n_buckets})"


def prune_buckets(df: DataFrame, bucket_ids: Collection[int]) -> DataFrame:
    """Filter the result of ``BucketedTable.read`` to the given buckets, without opening any other files."""
    bucket_id_expr = (
        f"int(regexp_extract(_metadata.file_name, {text(BUCKET_ID_PATTERN)}))"
    )
    return df.filter(
        f"{bucket_id_expr} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
    )

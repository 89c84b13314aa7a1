"""Versioned result tables and caches that are safe against job failures and retries.

Every write goes to a new numbered directory under the table path, and is committed only once Spark
has written its ``_SUCCESS`` marker::

    v000001                 full snapshot
    v000002.added.7         rows appended by batch 7
    v000003.whole.8         full snapshot after batch 8
    v000103.since4.108      rows appended from version 4 through batch 108, compacted into one directory

Readers see the latest committed snapshot plus subsequent appends. No rows are overwritten or
deleted, so partial writes are never visible. A writer that finds the latest version uncommitted marks
it as abandoned, so opening a table takes one directory listing and one commit check, regardless of
the number of versions. Concurrent writers are not supported.

A CSV table also stores each version's schema, and a manifest of its current files for external tools.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from itertools import takewhile
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prepwright.session import run_in_parallel
from prepwright.sources.csv_files import read_csv, write_csv
from prepwright.sources.folders import HadoopPath
from prepwright.sources.scratch import new_scratch_path

BATCH_NAME_PATTERN = re.compile(r"[\w-]+", re.ASCII)
VERSION_NAME_PATTERN = re.compile(
    rf"v(\d+)(?:\.(whole|added|since(\d+))\.({BATCH_NAME_PATTERN.pattern}))?", re.ASCII
)
BATCHES_PER_FOLDER = 100
MANIFEST_FILE = "_manifest.txt"


class TableVersion(NamedTuple):
    """A version directory that supersedes all earlier versions numbered ``first`` or higher."""

    number: int
    name: str
    first: int
    batch: str | None

    @classmethod
    def named(cls, name: str) -> TableVersion:
        number, kind, since, batch = VERSION_NAME_PATTERN.fullmatch(name).groups()
        return cls(
            int(number), name, int(number if kind == "added" else since or 0), batch
        )

    @property
    def abandoned_mark(self) -> str:
        return f"_{self.name}.abandoned"

    @property
    def schema_file(self) -> str:
        return f"_{self.name}.schema.json"


class StoredTable:
    """A directory-backed table. An instance sees the versions committed before it was created, plus its own writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: Literal["parquet", "csv"] = "parquet",
        schema: StructType | str | None = None,
    ):
        self.spark, self.path = spark, path
        self._folder = HadoopPath(spark, path)
        self._format = file_format
        self._schema = schema
        self._size_of = cache(self._folder.size_of)
        names = set(self._folder.names())
        versions = sorted(
            map(TableVersion.named, filter(VERSION_NAME_PATTERN.fullmatch, names))
        )
        self._last_number = versions[-1].number if versions else 0
        self._unfinished = (
            versions.pop()
            if versions and not self._is_complete(versions[-1].name)
            else None
        )
        self._versions = [
            version for version in versions if version.abandoned_mark not in names
        ]

    def exists(self) -> bool:
        return bool(self._versions)

    def has_batch(self, batch: str | int) -> bool:
        return any(version.batch == str(batch) for version in self._versions)

    def has_batches(self) -> bool:
        return any(version.batch is not None for version in self._versions)

    def paths(self) -> list[str]:
        """Return the directories that hold the table's current rows, oldest first."""
        return [f"{self._folder.path}/{version.name}" for version in self._current()]

    def sizes(self) -> list[int]:
        """Return the size in bytes of each directory in ``paths``."""
        return [self._size_of(version.name) for version in self._current()]

    def read(self, path_slice: slice = slice(None)) -> DataFrame:
        """Read the full table, or only a slice of its ``paths``."""
        if not self.exists():
            raise FileNotFoundError(f"No complete table in {self._folder.path}")
        if self._format == "csv":
            return read_csv(
                self.spark,
                self.paths()[path_slice],
                self._schema or self._stored_schema(),
            )
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*self.paths()[path_slice])

    def replace(
        self,
        df: DataFrame,
        batch: str | int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table's contents with ``df``. Already committed batches are skipped."""
        self._write(df, "whole", batch, partition_by)

    def append(self, df: DataFrame, batch: str | int) -> None:
        """Append a batch, periodically compacting recent appends. Already committed batches are skipped."""
        deltas = list(
            takewhile(
                lambda version: version.first == version.number,
                reversed(self._current()),
            )
        )
        if len(deltas) + 1 < BATCHES_PER_FOLDER:
            self._write(df, "added", batch, ())
        else:
            self._write(
                df.unionByName(self.read(slice(-len(deltas), None))),
                f"since{deltas[-1].number}",
                batch,
                (),
            )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch: str | int | None,
        partition_by: Sequence[str],
    ) -> None:
        name = f"v{self._last_number + 1:06d}"
        if batch is not None:
            if not BATCH_NAME_PATTERN.fullmatch(str(batch)):
                raise ValueError(
                    f"A batch name has only letters, digits, '_' and '-', not {batch!r}"
                )
            if self.has_batch(batch):
                return
            name += f".{kind}.{batch}"
        if self._unfinished:
            self._folder.write_text(self._unfinished.abandoned_mark, "")
        version = self._unfinished = TableVersion.named(name)
        self._last_number = version.number
        self._write_files(df, version, partition_by)
        if not self._is_complete(name):
            raise RuntimeError(
                f"No _SUCCESS file in {self.path}/{name}; the cluster must not turn these markers off"
            )
        self._versions.append(version)
        self._schema, self._unfinished = df.schema, None
        if self._format == "csv":
            self._publish_manifest()

    def _write_files(
        self, df: DataFrame, version: TableVersion, partition_by: Sequence[str]
    ) -> None:
        path = f"{self._folder.path}/{version.name}"
        if self._format == "csv":
            self._folder.write_text(version.schema_file, df.schema.json())
            write_csv(df, path)
        else:
            _write_parquet(df, path, partition_by)

    def _publish_manifest(self) -> None:
        """Write a manifest of the current CSV files, one per line, relative to the table path."""
        folders = {
            version.name: HadoopPath(self.spark, path)
            for version, path in zip(self._current(), self.paths())
        }
        files = sorted(
            f"{name}/{file}"
            for name, folder in folders.items()
            for file in folder.names()
        )
        self._folder.write_text(
            MANIFEST_FILE,
            "".join(f"{file}\n" for file in files if file.endswith(".csv")),
        )

    def _stored_schema(self) -> StructType:
        return StructType.fromJson(
            json.loads(self._folder.read_text(self._versions[-1].schema_file))
        )

    def _is_complete(self, name: str) -> bool:
        return self._folder.has(f"{name}/_SUCCESS")

    def _current(self) -> list[TableVersion]:
        active_versions: list[TableVersion] = []
        for version in reversed(self._versions):
            if not active_versions or version.number < active_versions[-1].first:
                active_versions.append(version)
        return active_versions[::-1]


def _write_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    if partition_by and HadoopPath(df.sparkSession, path).names() == ["_SUCCESS"]:
        # An empty partitioned write produces no data files, so add one from which readers can infer the schema.
        df.limit(0).write.parquet(path, mode="append")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a versioned Parquet table."""
    return StoredTable(spark, path).read()


def store(
    df: DataFrame, output: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the table ``name`` in the ``output`` directory and read it back."""
    spark = df.sparkSession
    table = StoredTable(spark, f"{output or new_scratch_path(spark, 'output')}/{name}")
    table.replace(df, partition_by=partition_by)
    return table.read()


def write_tables_in_parallel(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str | None
) -> dict[str, DataFrame]:
    """Write several tables concurrently and return the stored DataFrames by table name."""
    output = output or new_scratch_path(spark, "output")
    stored_dfs = run_in_parallel(
        spark, *(partial(store, df, output, name) for name, df in tables.items())
    )
    return dict(zip(tables, stored_dfs))


def read_or_build_table(
    table: StoredTable, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read ``table``, calling ``build`` to populate it only if it has no committed version.

    The result is always read from the cache, so the first run and later runs see the same data.
    """
    if not table.exists():
        table.replace(build())
    return table.read()

"""Concatenate part files into a single file, in parallel where the file system allows."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from prepwright.operators.task_rows import map_rows, iter_rows
from prepwright.sources.folders import HadoopPath
from prepwright.sources.scratch import create_local_df


def join_files(
    spark: SparkSession, folder: HadoopPath, parts: Sequence[str], name: str
) -> None:
    """Concatenate ``parts`` into a new file ``name`` in ``folder``. The part files may be deleted.

    On a mounted file system, tasks copy the parts to their offsets in parallel. Other file systems
    fall back to ``HadoopPath.concatenate``.
    """
    local_dir = folder.mounted_path()
    if local_dir is None:
        folder.concatenate(parts, name)
        return
    sizes = [(local_dir / part).stat().st_size for part in parts]
    with open(local_dir / name, "xb") as output_file:
        output_file.truncate(sum(sizes))
    offsets_df = create_local_df(
        spark, zip(parts, accumulate(sizes, initial=0)), "part string, offset bigint"
    )
    copied_sizes = map_rows(
        offsets_df, partial(_copy_parts, folder=local_dir, name=name), "n_bytes bigint"
    ).collect()
    if sum(n_bytes for (n_bytes,) in copied_sizes) != sum(sizes):
        raise OSError(f"The parts of {local_dir / name} changed while they were joined")


def _copy_parts(
    batches: Iterator[pa.RecordBatch], folder: Path, name: str
) -> Iterator[tuple[int]]:
    """Copy each part to its offset and yield its size. Writes are idempotent, so task retries are safe."""
    for row in iter_rows(batches):
        with open(folder / row["part"], "rb") as part_file, open(
            folder / name, "r+b"
        ) as output_file:
            output_file.seek(row["offset"])
            shutil.copyfileobj(part_file, output_file)
            n_bytes = part_file.tell()
        yield (n_bytes,)

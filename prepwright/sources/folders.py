"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on cluster storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark, self._jvm = spark, spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(str(path))
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._root.getName()

    def parent(self) -> HadoopPath:
        return HadoopPath(
            self._spark, self._files.makeQualified(self._root).getParent().toString()
        )

    def child(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def mounted_path(self) -> Path | None:
        """Return the local path if the scheme is ``file``, otherwise None."""
        uri = self._files.makeQualified(self._root).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._root, name))

    def size_of(self, name: str) -> int:
        """Return the total size of an entry in bytes, including any nested files."""
        return self._files.getContentSummary(
            self._path_class(self._root, name)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._files.open(self._path_class(self._root, name))) as stream:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._path_class(self._root, name))) as stream:
            stream.write(bytearray(text.encode()))

    def concatenate(self, parts: Sequence[str], name: str) -> None:
        """Concatenate ``parts`` into a new file. Use only on part files created by this application.

        HDFS relinks their blocks, which deletes the part files. Other file systems use a sequential stream copy.
        """
        target = self._path_class(self._root, name)
        sources = [self._path_class(self._root, part) for part in parts]
        supports_concat = self._files.hasPathCapability(
            self._root, "fs.capability.paths.concat"
        )
        with closing(self._files.create(target, False)) as output:
            for source in () if supports_concat else sources:
                with closing(self._files.open(source)) as stream:
                    stream.transferTo(output)
        if supports_concat:
            non_empty_sources = [
                source
                for source in sources
                if self._files.getFileStatus(source).getLen()
            ]
            java_array = self._spark.sparkContext._gateway.new_array(
                self._path_class, len(non_empty_sources)
            )
            java_array[:] = non_empty_sources
            self._files.concat(target, java_array)

    def move_to(self, target: HadoopPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target.parent()._root)
        if not self._files.rename(self._root, target._root):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories created by this application."""
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Delete this directory on application exit. Use only on directories created by this application."""
        self._files.deleteOnExit(self._root)

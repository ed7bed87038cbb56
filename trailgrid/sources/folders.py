"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and is not overwritten")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted file and directory names in ``path``, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text(
    spark: SparkSession, path: str, text: str, followed_by: Iterable[str] = ()
) -> None:
    """Write a short ``text`` to a new file, then append the ``followed_by`` files by streaming."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())
        for part_path in followed_by:
            with closing(
                file_system.open(_resolve_hadoop_path(spark, part_path)[1])
            ) as input_stream:
                input_stream.transferTo(output_stream)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


class TemporaryFolder:
    """A uniquely named directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden, unused staging path and rename it to ``path`` if the block succeeds.

    On a file system with atomic renames, ``path`` is never left partially written.
    """
    require_path_absent(spark, path)
    temp_dir = TemporaryFolder(spark, posixpath.dirname(path.rstrip("/")), "_staging")
    try:
        staging_path = f"{temp_dir.path}/draft"
        yield staging_path
        require_path_absent(spark, path)
        file_system, source_path = _resolve_hadoop_path(spark, staging_path)
        if not file_system.rename(source_path, _resolve_hadoop_path(spark, path)[1]):
            raise OSError(f"could not rename {staging_path} to {path}")
    finally:
        temp_dir.remove()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

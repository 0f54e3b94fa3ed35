"""Directory utilities for shared storage, on any file system that Spark is configured to access."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from daybook.session import is_local_master

_temp_dirs: list[str] = []


class FileSystemClient:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def children(self, path: str) -> list[str]:
        entries = self._files.listStatus(self._path(path)) if self.exists(path) else ()
        return sorted(f"{path}/{entry.getPath().getName()}" for entry in entries)

    def usage(self, path: str) -> tuple[int, int]:
        """Return the total size in bytes and the file count under a path."""
        if not self.exists(path):
            return 0, 0
        summary = self._files.getContentSummary(self._path(path))
        return summary.getLength(), summary.getFileCount()

    def touch(self, path: str) -> None:
        self._files.create(self._path(path)).close()

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def uri(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()


def get_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for Python workers, which cannot use the Hadoop API."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the shared checkpoint directory, where data survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_master(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
        checkpoint_dir = sc.getCheckpointDir()
    path = f"{checkpoint_dir.rstrip('/')}/daybook/{prefix}-{uuid.uuid4().hex}"
    _temp_dirs.append(path)
    return path


@contextmanager
def scratch_removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete temporary directories created in the block on exit, invalidating any DataFrames that read them."""
    initial_count = len(_temp_dirs)
    try:
        yield
    finally:
        while len(_temp_dirs) > initial_count:
            path = _temp_dirs.pop()
            FileSystemClient(spark, path).remove(path)

"""Metadata operations on folders, through the same Hadoop file systems that Spark writes to."""

import re
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._class = partial(getattr, spark._jvm)
        self._as_path = self._class("org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the path as Spark resolves it, for tools unaware of the default file system."""
        uri = self._files.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else uri.toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._as_path(self.child(name)))

    def size(self) -> int:
        """Return the folder's recursive size in bytes, or 0 if it does not exist."""
        exists = self._files.exists(self._root)
        return self._files.getContentSummary(self._root).getLength() if exists else 0

    def values(self, partition_key: str) -> list[str]:
        """Return the values of all `partition_key=VALUE` entries; empty if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        # Fetch the listing as one string so that it takes a single JVM call regardless of length.
        entries = self._files.listStatus(self._root)
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return re.findall(rf"/{partition_key}=([\w-]+)[,}}]", listing)

    def numbers(self, partition_key: str) -> list[int]:
        """Return the integer values of all `partition_key=N` entries in ascending order."""
        return sorted(map(int, self.values(partition_key)))

    def publish(self, name: str, write: Callable[[str], None]) -> bool:
        """Call `write` on a hidden temporary path, then atomically rename it to `name`.

        Readers never see partial output. If `name` already exists, skip the write and return
        False, which makes retries idempotent.
        """
        if self.has(name):
            return False
        temp_name = f"_pending-{uuid.uuid4().hex}"
        write(self.child(temp_name))
        self.rename(temp_name, name)
        return True

    def rename(self, old: str, new: str) -> None:
        if not self._files.rename(
            self._as_path(self.child(old)), self._as_path(self.child(new))
        ):
            raise OSError(f"could not rename {old} to {new} in {self.path}")

    def publish_text(self, name: str, text: str) -> bool:
        """Publish one small file without starting a Spark job."""

        def write(path: str) -> None:
            stream = self._files.create(self._as_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        return self.publish(name, write)

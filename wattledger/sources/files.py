"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?{}\[\]]")


def escape_file_path(file_path: str) -> str:
    """URL-decode a ``_metadata.file_path`` and escape glob characters so Spark reads exactly that file."""
    return _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", unquote(file_path))


class HadoopPath:
    """A file or folder on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the session and working directory."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified URI in the format used by ``_metadata.file_path``."""
        return HadoopPath(self._spark, self.qualified())._path.toUri().toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob, or an empty list if this folder does not exist."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or ()
        )

    def move_into(self, folder: str) -> None:
        """Move a newly written file into a folder, creating the folder if needed."""
        target = HadoopPath(self._spark, f"{folder}/{self._path.getName()}")._path
        if not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(self._path, target)
        ):
            raise OSError(f"could not move {self._path.toString()} into {folder}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._path.getParent().suffix(f"/.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(
                f"another writer published {self._path.toString()} first"
            )


class ManagedFolder(HadoopPath):
    """A new, uniquely named folder. These are the only paths that this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        self._files.delete(self._path, True)

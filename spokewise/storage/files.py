"""File utilities for any Hadoop-compatible file system configured in Spark."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob characters so Spark's readers treat paths like `out[1]` or `a*` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A folder on local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(location)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)
        self._jvm = spark._jvm
        self.location = self._root.toString().rstrip("/")

    @property
    def mounted_path(self) -> str | None:
        """The folder's local file system path, or None if its URI scheme is not `file`."""
        uri = self._root.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Check whether this location exists and is a folder."""
        return self._fs.isDirectory(self._root)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Check whether a file or subfolder with this name exists."""
        return self._fs.exists(self._path(name))

    def files(self, suffix: str) -> dict[str, int]:
        """Map the name of each top-level file ending in `suffix` to its size in bytes."""
        entries = (
            (status.getPath().getName(), status)
            for status in self._fs.listStatus(self._root)
        )
        matches = ((name, status) for name, status in entries if name.endswith(suffix))
        return {name: status.getLen() for name, status in matches if status.isFile()}

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the names that match `pattern`, in sorted order."""
        return [self._name_of(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last name that matches `pattern`, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._name_of(matches[len(matches) - 1]) if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"Another writer has already published {target_path}")

    def publish_copy(self, name: str, source: str) -> None:
        """Atomically copy a file from any location into this folder."""
        source_path = self._new_path(source)
        temp_path = self._path(f"_{uuid4().hex}.draft")
        hadoop_conf = self._fs.getConf()
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            source_path.getFileSystem(hadoop_conf),
            source_path,
            self._fs,
            temp_path,
            False,
            hadoop_conf,
        )
        if not self._fs.rename(temp_path, self._path(name)):
            raise OSError(f"Could not copy {source} to {self.location}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. The caller must have created it in the current run."""
        self._fs.delete(self._path(name), True)

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._new_path(f"{literal(self.location)}/{pattern}"))
            or []
        )

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")

"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def find(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the paths under ``root`` that match a glob pattern, relative to ``root``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(root)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, or an empty marker file by default."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small binary file and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder or its subfolders contain a non-hidden, non-empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    listing = fs.listStatusIterator(hadoop_path)
    while listing.hasNext():
        entry = listing.next()
        if entry.getPath().getName().startswith(("_", ".")):
            continue
        if (
            has_data_files(spark, entry.getPath().toString())
            if entry.isDirectory()
            else entry.getLen() > 0
        ):
            return True
    return False


class TemporaryFolder:
    """A uniquely named temporary folder, deleted on request or on JVM exit. Nothing outside it is deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._created = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._created)
        self._system.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._created, True)
        self._system.cancelDeleteOnExit(self._created)

"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path that Spark can read.
"""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_first_nonblank_line(spark: SparkSession, uri: str) -> str | None:
    """Read the first non-blank line of a UTF-8 file, which may be compressed."""
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_path = hadoop.fs.Path(java.net.URI(uri))
    conf = spark._jsc.hadoopConfiguration()
    codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hadoop_path)
    stream = hadoop_path.getFileSystem(conf).open(hadoop_path)
    stream_reader = java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"
    )
    with closing(java.io.BufferedReader(stream_reader)) as reader:
        lines = (line.removeprefix("\ufeff") for line in iter(reader.readLine, None))
        return next(filter(str.strip, lines), None)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern."""
    fs, glob_path = _resolve(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or []]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the modification time of ``_SUCCESS`` in epoch milliseconds, or None if missing."""
    fs, marker_path = _resolve(spark, f"{folder}/{SUCCESS_MARKER}")
    return (
        fs.getFileStatus(marker_path).getModificationTime()
        if fs.exists(marker_path)
        else None
    )


class ManagedFolder:
    """A directory created by this run. The library never moves or deletes unmanaged directories."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self.path = path
        self._spark = spark
        self._client, self._location = _resolve(spark, path)

    def move(self, source: str, target: str) -> None:
        """Rename an entry. Both paths are relative to this directory."""
        _, source_path = _resolve(self._spark, f"{self.path}/{source}")
        _, target_path = _resolve(self._spark, f"{self.path}/{target}")
        if not self._client.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def remove(self, entry: str = "") -> None:
        """Recursively delete ``entry``, or the whole directory if no entry is given."""
        self._client.delete(self._location.suffix(f"/{entry}"), True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._client.deleteOnExit(self._location)

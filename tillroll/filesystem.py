"""Directory listings and small marker files on any Hadoop file system: HDFS, an object store or local disk."""

import json
import re
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession

from tillroll.errors import ConcurrentWriteError


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, or a glob has any match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, wait_seconds: float = 0) -> None:
    """Raise ``FileNotFoundError`` unless the path exists or appears within ``wait_seconds``.

    A directory with an uncommitted Spark write is treated as missing.
    """
    deadline = time.monotonic() + wait_seconds
    while not exists(spark, path) or _is_being_written(spark, path):
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            raise FileNotFoundError(f"No complete input at {path}")
        time.sleep(min(remaining, 1))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a directory. Files, globs and missing paths return False."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def _is_being_written(spark: SparkSession, path: str) -> bool:
    return is_directory(spark, path) and exists(spark, f"{path}/_temporary")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths are equal or nested, since overwriting one would destroy the other."""
    directories = sorted(qualify_path(spark, path).rstrip("/") + "/" for path in paths)
    for outer, inner in zip(directories, directories[1:]):
        if inner.startswith(outer):
            raise ValueError(
                f"A job's inputs and outputs must not overlap: {outer} and {inner}"
            )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it is missing."""
    fs, pattern = _get_filesystem_and_path(spark, f"{directory}/[^._]*")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or [])


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first data file found at a file, directory or glob, or None if Spark would find none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    for status in fs.globStatus(hadoop_path) or []:
        candidate = status.getPath().toString()
        if status.isDirectory():
            candidate = find_first_data_file(spark, f"{candidate}/[^._]*")
        elif status.getPath().getName().startswith(("_", ".")):
            continue
        if candidate:
            return candidate
    return None


def has_file_signature(spark: SparkSession, path: str, signature: bytes) -> bool:
    """Return whether a file starts with the given magic bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(signature))) == signature
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON marker file atomically."""
    create_file_atomically(spark, path, json.dumps(content).encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so that readers never see a partial write."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish_path(spark, staging_path, path)


def publish_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise ConcurrentWriteError(f"Another writer already created {path}")


class TemporaryDirectory:
    """A new, uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}_{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def validate_path_component(name: str) -> str:
    """Return a run or batch name if it is safe to use in a path; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"Use only letters, digits, dots, hyphens and underscores in a name: {name!r}"
        )
    return name

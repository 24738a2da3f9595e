"""List the input files of a delivery and detect unreadable ones."""

import logging
import re
from collections.abc import Callable, Collection
from itertools import takewhile
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from tillroll.filesystem import is_directory, qualify_path
from tillroll.functions import ColumnOrName

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"
_FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+)\.\s"
)


def relative_file_path(
    spark: SparkSession, source: str, file_path: ColumnOrName = "_metadata.file_path"
) -> Column:
    """Return a file's path relative to ``source``: a directory, a single file's parent, or a glob's literal prefix."""
    segments = (
        re.sub(_SCHEME_AND_HOST, "", qualify_path(spark, source)).strip("/").split("/")
    )
    prefix_depth = len(
        list(takewhile(lambda segment: not re.search(r"[*?\[{]", segment), segments))
    )
    depth = (
        prefix_depth
        if is_directory(spark, source)
        else min(prefix_depth, len(segments) - 1)
    )
    encoded_path = regexp_replace(
        file_path, f"{_SCHEME_AND_HOST}(/[^/]+){{{depth}}}/", ""
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def run_skipping_unreadable_files(
    scan: DataFrame, job: Callable[[DataFrame], Result]
) -> tuple[Result, list[str]]:
    """Run a job on the fully readable files of a scan, and return its result and the unreadable paths.

    Spark's ``ignoreCorruptFiles`` would silently keep the first rows of a corrupt file. Instead, the job is retried
    without the failed file, so it must be idempotent. Each unreadable file costs one retry.
    """
    unreadable_paths: list[str] = []
    while True:
        is_excluded = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "").isin(
            unreadable_paths
        )
        try:
            return (
                job(scan.filter(~is_excluded) if unreadable_paths else scan),
                unreadable_paths,
            )
        except (PySparkException, Py4JJavaError) as error:
            match = _FAILED_FILE_PATTERN.search(str(error))
            if match is None or urlsplit(match[1]).path in unreadable_paths:
                raise
            logger.warning("%s cannot be read", match[1])
            unreadable_paths.append(urlsplit(match[1]).path)


def list_input_files(
    scan: DataFrame, source: str, unreadable_paths: Collection[str]
) -> DataFrame:
    """Return ``file_name`` and ``is_readable`` for every file in a scan of ``source``, including empty files."""
    spark = scan.sparkSession
    paths = scan.inputFiles()
    is_readable = [urlsplit(path).path not in unreadable_paths for path in paths]
    files = pa.table(
        {
            "path": pa.array(paths, pa.string()),
            "is_readable": pa.array(is_readable, pa.bool_()),
        }
    )
    return spark.createDataFrame(files).select(
        relative_file_path(spark, source, "path").alias("file_name"), "is_readable"
    )

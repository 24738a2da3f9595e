"""Materialize intermediate tables in the cluster's shared storage.

DataFrames that a job reuses or passes between iterations are written there as Parquet. This truncates
lineage, tolerates executor loss, and gives the optimizer actual sizes instead of estimates.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.filesystem import TemporaryDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryDirectory]] = ContextVar("made_in_block")
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryDirectory] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_workspace(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder, deleted when the enclosing :func:`scratch` block or the application exits."""
    return _create_temp_folder(spark, label).path


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryDirectory:
    folder = TemporaryDirectory(spark, get_shared_folder(spark), f"tillroll_{label}")
    _scoped_temp_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch() -> Iterator[None]:
    """Delete intermediate tables created in a block or function when it exits. Results must be stored elsewhere."""
    folders: list[TemporaryDirectory] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def create_temp_output_path(spark: SparkSession) -> str:
    """Return an unused path in a new workspace, for job output that is only needed within this application."""
    return f"{create_workspace(spark, 'job')}/output"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and return a DataFrame that reads them."""
    spark = df.sparkSession
    folder = _create_temp_folder(spark, "step")
    df.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by :func:`materialize`. It must not be read again."""
    _materialized_folders.pop(materialized_df).remove()


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects global aggregates when the returned DataFrame is written."""
    observation = Observation()
    return (
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items())),
        observation,
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute global aggregates in the same pass."""
    df, observation = observe_metrics(df, **metrics)
    return materialize(df), observation.get

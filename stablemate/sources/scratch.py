"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stablemate.sources import files

# The folder that this process created for each materialized DataFrame. Only these are ever deleted on release.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_temp_folder(spark: SparkSession) -> str:
    """Make a folder of our own under ``spark.checkpoint.dir``. It is removed when the application ends."""
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/stablemate-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` and read them back, to truncate lineage and give the optimizer accurate size statistics."""
    return _write_and_read(rows.sparkSession, rows)


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            _remove_folder(df.sparkSession, folder)


def transfer_ownership(materialized_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``rows``, the only reader of ``materialized_df``, registered so that releasing it deletes the files."""
    _MATERIALIZED_FOLDERS[rows] = _MATERIALIZED_FOLDERS.pop(materialized_df)
    return rows


@contextmanager
def held(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but release on exit so that a long-running stream does not leak files."""
    materialized_df = _write_and_read(spark, rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def held_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a folder from :func:`create_temp_folder` and delete it on exit."""
    folder = create_temp_folder(spark)
    try:
        yield folder
    finally:
        _remove_folder(spark, folder)


def _write_and_read(spark: SparkSession, rows: DataFrame) -> DataFrame:
    folder = create_temp_folder(spark)
    rows.write.parquet(f"{folder}/rows", compression="zstd")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def _remove_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stablemate-"))
    return sc.getCheckpointDir()

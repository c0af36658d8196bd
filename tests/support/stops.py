"""Fault injection helpers for testing interrupted jobs."""

import contextlib
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from stablemate.sources.lake import Lake
from stablemate.sources.manifests import read_manifests


@contextlib.contextmanager
def stopping_at(method: str, table: str) -> Iterator[None]:
    """Patch a Lake method to raise for the given table, and assert that the enclosed job fails."""
    original_method = getattr(Lake, method)

    def fail_for_table(
        lake: Lake, name: str, *args: object, **kwargs: object
    ) -> object:
        if name == table:
            raise InterruptedError("stopped by the test")
        return original_method(lake, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Lake, method, fail_for_table)
        yield


def list_data_files(lake: Lake, table_pattern: str, partition: str = "") -> set[Path]:
    """Return the current Parquet files of the matching tables.

    Spark gives every new file a unique name, so an unchanged set means nothing was rewritten.
    """
    return {
        file
        for table_dir in Path(lake.root).glob(table_pattern)
        for manifest in read_manifests(lake.spark, str(table_dir))[:1]
        for folder in manifest.folders
        if partition in folder
        for file in (table_dir / folder).glob("*.parquet")
    }


def inject_write_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose tasks fail at execution time, once the write has started."""
    return df.repartition(2).filter(
        "assert_true(rand() < 0, 'failed by the test') IS NULL"
    )

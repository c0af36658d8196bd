"""Read-only access to source tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from stablemate.sources.schemas import TABLE_SCHEMAS


class TableReader(Protocol):
    """Interface for reading tables by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolderReader:
    """Reader for source tables stored as ``<path>/<name>.parquet``, either a file or a folder of files."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        return read_files(self.spark, name, f"{self.path}/{name}.parquet")


class FilteredTableReader:
    """Reader that pushes a filter on ``series_id``, ``season`` or both down to the scan.

    Marts are computed independently per series and season, so filtering does not change the selected results.
    """

    def __init__(
        self,
        reader: TableReader,
        series_id: int | None = None,
        season: int | None = None,
    ):
        self.spark = reader.spark
        self._tables = reader
        self._wanted = {"series_id": series_id, "season": season}

    def read(self, name: str) -> DataFrame:
        df = self._tables.read(name)
        for column, value in self._wanted.items():
            if value is not None and column in df.columns:
                df = df.filter(f"{column} = {value:d}")
        return df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def read_files(
    spark: SparkSession, table_name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC or JSON Lines files using a source table's schema."""
    return (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        .format(file_format)
        .option("mode", "FAILFAST")
        .load(path)
    )


def stream_files(
    spark: SparkSession,
    table_name: str,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a landing folder using a source table's schema."""
    reader = (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .format(file_format)
        .option("mode", "FAILFAST")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)

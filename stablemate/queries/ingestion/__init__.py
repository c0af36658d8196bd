"""Validation, parsing and loading of landed API responses."""

from pyspark.sql import DataFrame, SparkSession
from stablemate.plans.models import Models
from stablemate.sources.lake import Lake, open_tables


def _read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read("api_responses")

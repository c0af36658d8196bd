"""End-to-end jobs, run on a temporary lake seeded from the given tables. Each returns the job's report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stablemate.jobs import upkeep, warehouse
from stablemate.joins import skew_aware_join
from stablemate.keys import PAIRING_KEY, SERIES_KEY
from stablemate.plans.models import NON_LAP_STAGING_MODELS
from stablemate.plans.reports import Reports
from stablemate.queries import AS_OF
from stablemate.sources.lake import Lake


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all models, and return the row count and failed checks for each."""
    return warehouse.build_warehouse(Lake.temporary(spark, data_dir)).summary


def rebuild_touched_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed API responses, rebuild only the affected seasons, and report the changes per season."""
    lake = Lake.temporary(spark, data_dir)
    return warehouse.rebuild_affected_seasons(lake, lake.read("api_responses"))


def compact_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded loads, quarantine invalid rows, drop duplicates, and report the outcome for all raw rows."""
    return upkeep.compact_raw_tables(Lake.temporary(spark, data_dir))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the values that staging fails to parse or parses incorrectly, and the duplicates it drops."""
    lake = Lake.temporary(spark, data_dir)
    upkeep.record_rejects(lake)
    return lake.read(upkeep.REJECTS_TABLE)

"""Data quality checks on the models and audits of the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stablemate.operators import audits, checks, loads
from stablemate.plans.models import STAGING_MODELS, Models
from stablemate.queries import AS_OF
from stablemate.sources.lake import open_tables
from stablemate.sources.schemas import RACE_FEEDS


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null rows and affected series per not-null check. Use ``checks.passed`` for the overall status."""
    models = Models.over(spark, data_dir).keep(*STAGING_MODELS)
    return checks.report(
        checks.failures(models, checks.NOT_NULL_CHECKS), checks.NOT_NULL_CHECKS
    ).drop("rule")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and affected series per uniqueness check. Use ``checks.passed`` for the overall status."""
    return checks.report(
        checks.failures(Models.over(spark, data_dir), checks.UNIQUE_CHECKS),
        checks.UNIQUE_CHECKS,
    ).drop("rule")


def check_failures_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per series and check, showing what would block a series from being refreshed."""
    return checks.failures(Models.over(spark, data_dir).keep(*STAGING_MODELS))


def feed_coverage(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Report feed coverage and freshness per race, and flag feeds that need a backfill."""
    models = Models.over(spark, data_dir)
    return audits.feed_coverage(
        loads.union_feeds(models.tables.read, RACE_FEEDS), models.stg_schedule, today
    )


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-driver changes introduced by the latest reload of each race result."""
    return audits.result_corrections(open_tables(spark, data_dir).read("raw_results"))


def unmapped_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finishing statuses missing from the lookup table, which the marts treat as finished."""
    models = Models.over(spark, data_dir)
    return audits.unmapped_statuses(
        models.stg_results, models.stg_sprint_results, models.dim_dnf_status
    )


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile official totals with points earned to detect penalties, corrections and missing loads."""
    models = Models.over(spark, data_dir)
    return audits.standings_reconciliation(
        models.stg_driver_standings, models.stg_results, models.stg_sprint_results
    )

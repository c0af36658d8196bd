"""Season recap queries, from input context to generated text."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stablemate.functions.payloads import as_json
from stablemate.joins import join_null_safe
from stablemate.keys import PAIRING_KEY
from stablemate.operators import recaps
from stablemate.operators.relational import aggregate
from stablemate.plans.models import RECAP_MART
from stablemate.plans.reports import Reports
from stablemate.queries import AS_OF
from stablemate.sources.lake import Lake, open_tables
from stablemate.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Spark config key for the recap text writer, specified as package.module:attribute.
WRITER_CONFIG_KEY = "spark.stablemate.writer"


def narrative_round_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pairing's qualifying sessions, races and sprints as three JSON arrays in calendar order."""
    json_exprs = (f"{as_json(name)} AS {name}" for name in recaps.HISTORY_FIELDS)
    return Reports.over(spark, data_dir).round_history.selectExpr(
        *PAIRING_KEY, *json_exprs
    )


def narrative_points_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pairing's final points, taken from its two latest standings rows."""
    return Reports.over(spark, data_dir).closing_points


def narrative_pace_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each paired driver's consistency score and median lap time per season and team."""
    return Reports.over(spark, data_dir).pace_averages


def narrative_context(
    spark: SparkSession,
    data_dir: str,
    current_year: int = AS_OF.year,
    season: int | None = None,
) -> DataFrame:
    """Build each pairing's recap context as a JSON document, optionally filtered to one season."""
    return (
        Reports.over(spark, data_dir, season=season)
        .keep_recap_facts()
        .recap_context(current_year)
    )


def narrative_prompts(
    spark: SparkSession, data_dir: str, current_year: int = AS_OF.year
) -> DataFrame:
    """Build each pairing's recap prompt and the hash used to detect stale cached recaps."""
    return recaps.build_prompts(narrative_context(spark, data_dir, current_year))


def narrative_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each cached recap against the format its prompt requested, to detect model drift."""
    return recaps.check_recap_format(
        Reports.over(spark, data_dir).mart_season_narrative
    )

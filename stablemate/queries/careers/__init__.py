"""Career-level queries: line-up changes, head-to-head records and the teammate graph."""

from pyspark.sql import DataFrame, SparkSession

from stablemate.operators import careers, network
from stablemate.plans.models import Models


def lineup_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's runs of consecutive races with the same line-up, and the drivers who joined and left."""
    return careers.lineup_spells(Models.over(spark, data_dir).stg_results)


def career_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teammate pair's head-to-head record across all seasons, teams and series."""
    models = Models.over(spark, data_dir)
    return careers.head_to_head(models.mart_qualifying_h2h, models.mart_race_h2h)


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph: drivers comparable through shared teammates."""
    models = Models.over(spark, data_dir)
    return network.teammate_groups(models.stg_results, models.mart_race_h2h)


def teammate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all drivers' qualifying performance on a common scale, adjusted for teammate strength."""
    return network.ratings(Models.over(spark, data_dir).mart_qualifying_h2h)

"""Queries for the nine data marts."""

from pyspark.sql import DataFrame, SparkSession

from stablemate.plans.models import Models


def mart_qualifying_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teammates' qualifying times per race, with the gap and the faster driver."""
    return Models.over(spark, data_dir).mart_qualifying_h2h


def mart_race_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teammates' results per race, with the head-to-head winner and retirement reasons."""
    return Models.over(spark, data_dir).mart_race_h2h


def mart_sprint_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teammates' results per sprint, with the head-to-head winner and retirement reasons."""
    return Models.over(spark, data_dir).mart_sprint_h2h


def mart_pit_stop_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teammates' pit stops matched on stop number, with who pitted first and whose stop was faster."""
    return Models.over(spark, data_dir).mart_pit_stop_h2h


def mart_points_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's championship points and position after each race, with chart labels."""
    return Models.over(spark, data_dir).mart_points_trajectory


def mart_lap_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean laps (at most 1.5 times the race's median lap time) with each driver's team."""
    return Models.over(spark, data_dir).mart_lap_pace


def mart_lap_pace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lap time quartiles, spread and consistency score per driver and race."""
    return Models.over(spark, data_dir).mart_lap_pace_summary


def mart_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pairing's season scorecard with its seven head-to-head verdicts."""
    return Models.over(spark, data_dir).mart_season_summary


def mart_season_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cached recap for each pairing."""
    return Models.over(spark, data_dir).mart_season_narrative

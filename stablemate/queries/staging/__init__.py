"""Queries for the staging models (raw feeds parsed into typed rows) and the dimensions derived from them."""

from pyspark.sql import DataFrame, SparkSession

from stablemate.plans.models import Models


def stg_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's qualifying result per race, with times in milliseconds."""
    return Models.over(spark, data_dir).stg_qualifying


def stg_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's result per race."""
    return Models.over(spark, data_dir).stg_results


def stg_sprint_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's result per sprint."""
    return Models.over(spark, data_dir).stg_sprint_results


def stg_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's official championship standing after each race."""
    return Models.over(spark, data_dir).stg_driver_standings


def stg_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all laps for each driver, with lap times in seconds."""
    return Models.over(spark, data_dir).counting_reloads().stg_laps


def stg_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pit stop with its duration in seconds."""
    return Models.over(spark, data_dir).stg_pit_stops


def stg_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheduled race with its circuit, date and sprint flag."""
    return Models.over(spark, data_dir).stg_schedule


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers in each series, with every code and name variant found in qualifying data."""
    return Models.over(spark, data_dir).dim_drivers


def dim_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams in each series, with every name variant found in qualifying data."""
    return Models.over(spark, data_dir).dim_constructors


def dim_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheduled race with its chart label."""
    return Models.over(spark, data_dir).dim_races

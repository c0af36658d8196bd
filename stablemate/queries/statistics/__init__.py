"""Approximate statistics across all series, and forecasts for the current season."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stablemate.operators import estimates, forecasts
from stablemate.plans.models import Models
from stablemate.queries import AS_OF

logger = logging.getLogger(__name__)


def approx_circuit_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lap time percentiles for each circuit and season."""
    models = Models.over(spark, data_dir)
    return estimates.circuit_pace(models.lap_lists, models.stg_schedule)


def approx_field_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of drivers and teams, per season and cumulatively."""
    return estimates.field_sizes(Models.over(spark, data_dir).stg_results)


def race_winner_model(
    spark: SparkSession, data_dir: str, first_held_out_season: int = AS_OF.year
) -> DataFrame:
    """Predict the probability of driver 1 finishing ahead in each held-out race, with metrics as column metadata."""
    return _report_forecast(
        _forecast_race_winner(Models.over(spark, data_dir), first_held_out_season)
    )


def dnf_risk_model(
    spark: SparkSession, data_dir: str, first_held_out_season: int = AS_OF.year
) -> DataFrame:
    """Predict the DNF probability for each held-out race start, with metrics as column metadata."""
    return _report_forecast(
        _forecast_retirement_risk(Models.over(spark, data_dir), first_held_out_season)
    )


def forecast_quality(
    spark: SparkSession, data_dir: str, first_held_out_season: int = AS_OF.year
) -> DataFrame:
    """Evaluate error, discrimination and calibration of both forecasts and their baselines on held-out seasons."""
    models = Models.over(spark, data_dir).keep("stg_results")
    winner_metrics = _forecast_race_winner(
        models, first_held_out_season
    ).quality.selectExpr("'race_winner' AS forecast", "*")
    dnf_metrics = _forecast_retirement_risk(
        models, first_held_out_season
    ).quality.selectExpr("'dnf_risk' AS forecast", "*")
    return winner_metrics.unionByName(dnf_metrics)


def _forecast_race_winner(
    models: Models, first_held_out_season: int
) -> forecasts.Forecast:
    return forecasts.race_winner(
        models.mart_qualifying_h2h, models.mart_race_h2h, first_held_out_season
    )


def _forecast_retirement_risk(
    models: Models, first_held_out_season: int
) -> forecasts.Forecast:
    return forecasts.retirement_risk(
        models.stg_results, models.dim_dnf_status, first_held_out_season
    )


def _report_forecast(forecast: forecasts.Forecast) -> DataFrame:
    """Log the held-out metrics and return the predictions with those metrics as probability column metadata."""
    metrics = {row.scorer: row.asDict() for row in forecast.quality.collect()}
    logger.info("Held-out quality: %s", metrics)
    return forecast.odds.withMetadata(
        forecast.odds.columns[-1], {"held_out_quality": metrics}
    )

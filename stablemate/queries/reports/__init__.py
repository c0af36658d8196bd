"""Queries for the pairing report datasets, computed for all pairings at once."""

from pyspark.sql import DataFrame, SparkSession

from stablemate.operators.reports import overview, pit_stops, qualifying, reliability
from stablemate.operators.reports.selection import SELECT_ALL, Selection
from stablemate.plans.reports import Reports


def selector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable seasons, teams and pairings in display order."""
    return Reports.over(spark, data_dir).selector_options


def narrative_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pairing's report header: its verdicts and current recap."""
    return Reports.over(spark, data_dir).narrative_card


def quali_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pairing's qualifying wins, mean gap and number of comparable sessions."""
    return Reports.over(spark, data_dir).quali_stats


def quali_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying gap between teammates in each race, with chart labels."""
    return Reports.over(spark, data_dir).quali_delta


def quali_form_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point in teammates' qualifying gap, returning the race and the size of the shift."""
    return qualifying.detect_form_shift(
        Reports.over(spark, data_dir).mart_qualifying_h2h
    )


def race_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pairing's race wins and points."""
    return Reports.over(spark, data_dir).race_stats


def sprint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pairing's sprint wins and points."""
    return Reports.over(spark, data_dir).sprint_stats


def sprint_points_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teammate's points per sprint."""
    return Reports.over(spark, data_dir).sprint_points_by_round


def wins_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's qualifying and race wins within a pairing."""
    return Reports.over(spark, data_dir).wins_by_driver


def points_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both drivers' championship points over the season for each pairing."""
    return Reports.over(spark, data_dir).points_filtered


def race_points_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races in which one teammate outscored the other, with the points difference."""
    return Reports.over(spark, data_dir).race_points_swing


def race_position_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finishing position gap between teammates in each race."""
    return Reports.over(spark, data_dir).race_position_gap


def race_h2h_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pairing's cumulative head-to-head race wins."""
    return Reports.over(spark, data_dir).race_h2h_cumulative


def places_gained_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teammate's places gained from grid to finish, per race and as a running total."""
    return Reports.over(spark, data_dir).places_gained_cumulative


def places_gained_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teammate's mean and maximum places gained."""
    return Reports.over(spark, data_dir).places_gained_stats


def pit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teammate's mean pit stop duration and how often they pitted first."""
    return Reports.over(spark, data_dir).pit_stats


def pit_stops_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap and duration of each paired pit stop, per teammate."""
    return Reports.over(spark, data_dir).pit_stops_by_driver


def reliability_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teammate's retirements, mechanical failures and finish rate."""
    return Reports.over(spark, data_dir).reliability_stats


def dnf_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each teammate's retirements by category."""
    return Reports.over(spark, data_dir).dnf_by_category


def dnf_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every retirement with its cause and the teammate's points."""
    return Reports.over(spark, data_dir).dnf_log


def pace_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both drivers' lap time range and consistency per pairing and race."""
    return Reports.over(spark, data_dir).pace_by_round


def pace_consistency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teammates' season averages for consistency score and lap time spread."""
    return Reports.over(spark, data_dir).pace_consistency_stats


def race_time_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teammates' total time per race over the clean laps that both completed."""
    return Reports.over(spark, data_dir).keep("stg_results", "dim_races").race_time_gap


def pairing_rounds(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return qualifying, sprint and race results per round for the selected pairings (all by default)."""
    return selection.apply(
        _build_season_reports(selection, spark, data_dir).pairing_rounds
    )


def lap_pace_filtered(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return both teammates' clean laps per race for the selected pairings (all by default)."""
    return selection.apply(
        _build_season_reports(selection, spark, data_dir).lap_pace_filtered
    )


def rounds_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable races for each pairing's lap chart."""
    return overview.get_available_rounds(Reports.over(spark, data_dir).mart_race_h2h)


def undercut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether an undercut or overcut swapped the teammates' order at each paired pit stop."""
    models = Reports.over(spark, data_dir)
    stops = models.keep("mart_pit_stop_h2h").mart_pit_stop_h2h
    return pit_stops.compute_undercut_outcomes(
        stops, pit_stops.get_laps_around_stops(stops, models.lap_lists)
    )


def dnf_points_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the points lost to each retirement from the car's running position."""
    models = Reports.over(spark, data_dir).counting_reloads()
    return reliability.points_lost(
        models.stg_results, models.stg_laps, models.dim_dnf_status
    )


def _build_season_reports(
    selection: Selection, spark: SparkSession, data_dir: str
) -> Reports:
    """Build reports filtered by series and season only, since a race's median is computed across all teams."""
    return Reports.over(
        spark, data_dir, series_id=selection.series_id, season=selection.season
    )

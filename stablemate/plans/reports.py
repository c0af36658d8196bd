"""Report datasets, recap inputs and their upstream marts."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from stablemate.keys import LAP_ARRAY_COLUMNS
from stablemate.lists import explode_arrays
from stablemate.operators import recaps
from stablemate.operators.reports import (
    lap_times,
    overview,
    pit_stops,
    qualifying,
    races,
    reliability,
)
from stablemate.operators.reports.selection import Selection
from stablemate.operators.teammates import (
    get_selectable_pairings,
    filter_pairs_with_codes,
)
from stablemate.plans.models import Models

# Datasets used to render a pairing's report page.
REPORTS = (
    "lap_pace_filtered",
    "race_time_gap",
    "selector_options",
    "narrative_card",
    "pairing_rounds",
    "quali_stats",
    "quali_delta",
    "race_stats",
    "sprint_stats",
    "sprint_points_by_round",
    "wins_by_driver",
    "points_filtered",
    "race_points_swing",
    "race_position_gap",
    "race_h2h_cumulative",
    "places_gained_cumulative",
    "places_gained_stats",
    "pit_stats",
    "pit_stops_by_driver",
    "reliability_stats",
    "dnf_by_category",
    "dnf_log",
    "pace_by_round",
    "pace_consistency_stats",
)


class Reports(Models):
    """Warehouse models extended with the report datasets derived from them."""

    def keep_recap_facts(self) -> Self:
        """Materialize the models that :meth:`recap_context` reads repeatedly. Use when they are not persisted."""
        self.keep("stg_results", "dim_races")
        return self.keep(
            "mart_lap_pace_summary",
            "mart_qualifying_h2h",
            "mart_race_h2h",
            "mart_sprint_h2h",
        )

    def recap_context(self, current_year: int, season: int | None = None) -> DataFrame:
        """Build each pairing's recap context as a JSON document, optionally filtered to one season."""
        summary = Selection(season=season).apply(
            filter_pairs_with_codes(self.mart_season_summary)
        )
        return recaps.context(
            summary,
            self.round_history,
            self.closing_points,
            self.pace_averages,
            current_year,
        )

    def recap_prompts(self, current_year: int, season: int | None = None) -> DataFrame:
        """Build each pairing's recap prompt and its hash."""
        return recaps.build_prompts(self.recap_context(current_year, season))

    @cached_property
    def closing_points(self) -> DataFrame:
        return recaps.closing_points(
            self.mart_points_trajectory, get_selectable_pairings(self.mart_race_h2h)
        )

    @cached_property
    def pace_averages(self) -> DataFrame:
        return recaps.pace_averages(
            self.mart_lap_pace_summary, get_selectable_pairings(self.mart_race_h2h)
        )

    @cached_property
    def round_history(self) -> DataFrame:
        return recaps.round_history(
            self.mart_qualifying_h2h, self.mart_race_h2h, self.mart_sprint_h2h
        )

    @cached_property
    def selector_options(self) -> DataFrame:
        return overview.selector_options(self.mart_qualifying_h2h, self.mart_race_h2h)

    @cached_property
    def narrative_card(self) -> DataFrame:
        return overview.narrative_card(
            self.mart_season_summary, self.mart_season_narrative
        )

    @cached_property
    def pairing_rounds(self) -> DataFrame:
        marts = (self.mart_qualifying_h2h, self.mart_sprint_h2h, self.mart_race_h2h)
        return overview.pairing_rounds(*marts, self.dim_races)

    @cached_property
    def quali_stats(self) -> DataFrame:
        return qualifying.stats(self.mart_qualifying_h2h, self.mart_race_h2h)

    @cached_property
    def quali_delta(self) -> DataFrame:
        return qualifying.compute_session_gaps(self.mart_qualifying_h2h)

    @cached_property
    def race_stats(self) -> DataFrame:
        return races.stats(self.mart_race_h2h)

    @cached_property
    def sprint_stats(self) -> DataFrame:
        return races.sprint_stats(self.mart_sprint_h2h, self.mart_race_h2h)

    @cached_property
    def sprint_points_by_round(self) -> DataFrame:
        return races.sprint_points_by_round(self.mart_sprint_h2h)

    @cached_property
    def wins_by_driver(self) -> DataFrame:
        return races.wins_by_driver(self.mart_qualifying_h2h, self.mart_race_h2h)

    @cached_property
    def points_filtered(self) -> DataFrame:
        return races.get_championship_points(
            self.mart_points_trajectory, self.mart_race_h2h
        )

    @cached_property
    def race_points_swing(self) -> DataFrame:
        return races.points_swing(self.mart_race_h2h)

    @cached_property
    def race_position_gap(self) -> DataFrame:
        return races.position_gap(self.mart_race_h2h)

    @cached_property
    def race_h2h_cumulative(self) -> DataFrame:
        return races.compute_cumulative_wins(self.mart_race_h2h)

    @cached_property
    def places_gained_cumulative(self) -> DataFrame:
        return races.compute_cumulative_places_gained(self.mart_race_h2h)

    @cached_property
    def places_gained_stats(self) -> DataFrame:
        return races.places_gained_stats(self.mart_race_h2h)

    @cached_property
    def pit_stats(self) -> DataFrame:
        return pit_stops.compute_stats(self.mart_pit_stop_h2h)

    @cached_property
    def pit_stops_by_driver(self) -> DataFrame:
        return pit_stops.unpivot_by_driver(self.mart_pit_stop_h2h)

    @cached_property
    def reliability_stats(self) -> DataFrame:
        return reliability.stats(self.mart_race_h2h)

    @cached_property
    def dnf_by_category(self) -> DataFrame:
        return reliability.count_dnfs_by_category(self.mart_race_h2h)

    @cached_property
    def dnf_log(self) -> DataFrame:
        return reliability.build_dnf_log(self.mart_race_h2h)

    @cached_property
    def pace_by_round(self) -> DataFrame:
        return lap_times.get_pace_by_round(
            self.mart_lap_pace_summary, self.mart_race_h2h
        )

    @cached_property
    def pace_consistency_stats(self) -> DataFrame:
        return lap_times.compute_consistency_stats(
            self.mart_lap_pace_summary, self.mart_race_h2h
        )

    @cached_property
    def race_time_gap(self) -> DataFrame:
        return lap_times.compute_time_gap(self.clean_lap_lists, self.mart_race_h2h)

    @cached_property
    def pairing_lap_lists(self) -> DataFrame:
        return lap_times.get_pairing_lap_lists(self.clean_lap_lists, self.mart_race_h2h)

    @cached_property
    def lap_pace_filtered(self) -> DataFrame:
        return explode_arrays(self.pairing_lap_lists, LAP_ARRAY_COLUMNS)

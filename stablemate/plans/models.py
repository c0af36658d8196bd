"""The twenty warehouse models and their dependencies."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stablemate.keys import LAP_ARRAY_COLUMNS, PAIRING_KEY
from stablemate.lists import collect_arrays, explode_arrays
from stablemate.operators import dimensions, head_to_head, loads, pace, season, staging
from stablemate.operators.relational import latest_per_key
from stablemate.session import run_concurrently
from stablemate.sources.lake import open_tables
from stablemate.sources.scratch import materialize
from stablemate.sources.tables import FilteredTableReader, TableReader

STAGING_MODELS = (
    "stg_qualifying",
    "stg_results",
    "stg_sprint_results",
    "stg_driver_standings",
    "stg_laps",
    "stg_pit_stops",
    "stg_schedule",
)
NON_LAP_STAGING_MODELS = tuple(name for name in STAGING_MODELS if name != "stg_laps")
DIMENSIONS = ("dim_drivers", "dim_constructors", "dim_races", "dim_dnf_status")

# Marts built from staging models, summary marts built from those marts, and the mart of cached recaps.
RACE_MARTS = (
    "mart_lap_pace",
    "mart_qualifying_h2h",
    "mart_race_h2h",
    "mart_sprint_h2h",
    "mart_pit_stop_h2h",
    "mart_points_trajectory",
)
SUMMARY_MARTS = ("mart_lap_pace_summary", "mart_season_summary")
RECAP_MART = "mart_season_narrative"
MARTS = (*RACE_MARTS, *SUMMARY_MARTS, RECAP_MART)

LAYERS = {"staging": STAGING_MODELS, "dimension": DIMENSIONS, "mart": MARTS}

# Maps each lap-level dataset to the per-driver array model it is exploded from.
ARRAY_BACKED_MODELS = {
    "stg_laps": "lap_lists",
    "mart_lap_pace": "clean_lap_lists",
    "lap_pace_filtered": "pairing_lap_lists",
}


class Models:
    """Warehouse models over one set of source tables. Each is a lazy DataFrame, planned on first access.

    Assigning a DataFrame to a model, such as a persisted copy, overrides it for downstream models planned afterwards.
    """

    def __init__(self, tables: TableReader):
        self.tables = tables
        self.spark = tables.spark
        self._counts_reloads = False

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, **filters: int | None) -> Self:
        """Create the models from a directory of source tables, optionally filtered by ``series_id`` or ``season``."""
        return cls(FilteredTableReader(open_tables(spark, data_dir), **filters))

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        setattr(self, name, rows)

    def counting_reloads(self) -> Self:
        """Enable reload counting: a small planning-time job checks if staging a feed can skip the payload shuffle."""
        self._counts_reloads = True
        return self

    def keep(self, *names: str) -> Self:
        """Eagerly materialize these models in parallel to avoid recomputation. Lap models are stored as arrays."""
        self.counting_reloads()
        backing_names = [ARRAY_BACKED_MODELS.get(name, name) for name in names]
        materialized = run_concurrently(
            self.spark,
            lambda backing_name: materialize(self[backing_name]),
            backing_names,
        )
        for name, backing_name, rows in zip(
            names, backing_names, materialized, strict=True
        ):
            vars(self).pop(name, None)
            self[backing_name] = rows
        return self

    def _feed(self, name: str) -> tuple[DataFrame, bool]:
        """Return a raw table and whether it is known to have few reloads."""
        raw = self.tables.read(name)
        return raw, self._counts_reloads and loads.has_few_reloads(raw)

    @cached_property
    def stg_qualifying(self) -> DataFrame:
        return staging.qualifying(*self._feed("raw_qualifying"))

    @cached_property
    def stg_results(self) -> DataFrame:
        return staging.results(*self._feed("raw_results"))

    @cached_property
    def stg_sprint_results(self) -> DataFrame:
        return staging.results(*self._feed("raw_sprint_results"))

    @cached_property
    def stg_driver_standings(self) -> DataFrame:
        return staging.driver_standings(*self._feed("raw_driver_standings"))

    @cached_property
    def lap_lists(self) -> DataFrame:
        if "stg_laps" in vars(self):
            return collect_arrays(self.stg_laps, [*LAP_ARRAY_COLUMNS, "time_str"])
        return staging.lap_lists(*self._feed("raw_laps"))

    @cached_property
    def stg_laps(self) -> DataFrame:
        return staging.laps(self.lap_lists)

    @cached_property
    def stg_pit_stops(self) -> DataFrame:
        return staging.pit_stops(*self._feed("raw_pit_stops"))

    @cached_property
    def stg_schedule(self) -> DataFrame:
        return staging.schedule(self.tables.read("raw_schedule"))

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return dimensions.drivers(self.stg_qualifying)

    @cached_property
    def dim_constructors(self) -> DataFrame:
        return dimensions.constructors(self.stg_qualifying)

    @cached_property
    def dim_races(self) -> DataFrame:
        return dimensions.races(self.stg_schedule)

    @cached_property
    def dim_dnf_status(self) -> DataFrame:
        return self.tables.read("status_mapping")

    @cached_property
    def mart_qualifying_h2h(self) -> DataFrame:
        return head_to_head.qualifying(self.stg_qualifying, self.dim_races)

    @cached_property
    def mart_race_h2h(self) -> DataFrame:
        return head_to_head.results(
            self.stg_results, self.dim_dnf_status, self.dim_races, "race_winner_code"
        )

    @cached_property
    def mart_sprint_h2h(self) -> DataFrame:
        return head_to_head.results(
            self.stg_sprint_results,
            self.dim_dnf_status,
            self.dim_races,
            "sprint_winner_code",
        )

    @cached_property
    def mart_pit_stop_h2h(self) -> DataFrame:
        return head_to_head.pit_stops(
            self.stg_pit_stops, self.stg_results, self.dim_races
        )

    @cached_property
    def mart_points_trajectory(self) -> DataFrame:
        return season.build_points_trajectory(self.stg_driver_standings, self.dim_races)

    @cached_property
    def clean_lap_lists(self) -> DataFrame:
        """Build clean lap arrays, reusing staged laps if available or staging them with the required partitioning."""
        if "mart_lap_pace" in vars(self):
            return collect_arrays(self.mart_lap_pace, LAP_ARRAY_COLUMNS)
        if vars(self).keys() & {"stg_laps", "lap_lists"}:
            laps = self.lap_lists
        else:
            raw, few_reloads = self._feed("raw_laps")
            laps = staging.stage_laps_by_driver(raw, self.stg_results, few_reloads)
        return pace.lap_pace(laps, self.stg_results, self.dim_races)

    @cached_property
    def mart_lap_pace(self) -> DataFrame:
        return explode_arrays(self.clean_lap_lists, LAP_ARRAY_COLUMNS)

    @cached_property
    def mart_lap_pace_summary(self) -> DataFrame:
        return pace.lap_pace_summary(self.clean_lap_lists)

    @cached_property
    def mart_season_summary(self) -> DataFrame:
        return season.season_summary(
            self.mart_qualifying_h2h,
            self.mart_race_h2h,
            self.mart_sprint_h2h,
            self.mart_pit_stop_h2h,
        )

    @cached_property
    def mart_season_narrative(self) -> DataFrame:
        return latest_per_key(
            self.tables.read("raw_season_narratives"), PAIRING_KEY, "generated_at"
        )

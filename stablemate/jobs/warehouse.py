"""Build and store the dimensions and marts, either in full or incrementally for changed seasons."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stablemate.jobs import ingest
from stablemate.keys import LAP_ARRAY_COLUMNS, PAIRING_KEY, SEASON_KEY, SERIES_KEY
from stablemate.operators import checks
from stablemate.operators.relational import (
    aggregate,
    count_per_key,
    literal_rows,
    union_all,
)
from stablemate.operators.season import VERDICT_CONDITIONS
from stablemate.plans.models import (
    DIMENSIONS,
    LAYERS,
    ARRAY_BACKED_MODELS,
    MARTS,
    RACE_MARTS,
    STAGING_MODELS,
    NON_LAP_STAGING_MODELS,
    SUMMARY_MARTS,
    Models,
)
from stablemate.plans.reports import Reports
from stablemate.session import run_concurrently
from stablemate.sources.lake import Lake
from stablemate.sources.layout import Scope
from stablemate.sources.scratch import materialize

STORED_MODELS = (*MARTS, *DIMENSIONS)
MODELS = (*STAGING_MODELS, *STORED_MODELS)

# Stored models that depend on feeds, grouped by whether a row belongs to one season or a whole series.
SEASON_MODELS = (*RACE_MARTS, "dim_races", *SUMMARY_MARTS)
SERIES_MODELS = ("dim_drivers", "dim_constructors")
FEED_MODELS = (*SEASON_MODELS, *SERIES_MODELS)


class BuildResult(NamedTuple):
    """Result of a build: one ``summary`` row per model, and data quality check ``failures`` by series."""

    summary: DataFrame
    failures: DataFrame

    @property
    def passed(self) -> bool:
        return checks.passed(self.failures)


def build_warehouse(lake: Lake) -> BuildResult:
    """Rebuild every model from the raw tables and run all checks. Failed checks do not roll back the tables."""
    models = rebuild(lake)
    failures_df = materialize(checks.failures(models))
    return BuildResult(_summarize_build(models, failures_df), failures_df)


def build_model(lake: Lake, name: str) -> DataFrame:
    """Rebuild one model from the raw tables. Staging models are views and are returned without being stored."""
    if name not in MODELS:
        raise ValueError(f"there is no model named {name}")
    models = Models(lake)
    if name in STORED_MODELS:
        write_models(models, lake, [name])
    return models[name]


def rebuild(
    lake: Lake, scope: Scope | None = None, names: Sequence[str] = STORED_MODELS
) -> Models:
    """Rebuild and store dimensions and marts, optionally only for the series in ``scope``.

    A model that has only had scoped builds is not considered stored until its first full build.
    """
    models = _build_models(lake, names, scope)
    _mark_fresh(lake, scope)
    return models


def load_stored_models(
    lake: Lake, scope: Scope | None = None, rebuilt: Sequence[str] = ()
) -> Reports:
    """Load models that are fully stored or were just ``rebuilt`` for the scope. Others are derived from raw tables."""
    models = Reports(lake.within(scope))
    for name in STORED_MODELS:
        if name in rebuilt or lake.has(name):
            models[name] = lake.read(name, scope)
    return models


def write_models(
    models: Models,
    lake: Lake,
    names: Sequence[str],
    scope: Scope | None = None,
    starts_empty: bool = False,
) -> None:
    """Write independent models concurrently, and point downstream models at the written tables."""

    def write_model(name: str) -> DataFrame:
        lake.replace(
            name,
            models[ARRAY_BACKED_MODELS.get(name, name)],
            scope,
            starts_empty,
            LAP_ARRAY_COLUMNS if name in ARRAY_BACKED_MODELS else (),
        )
        return lake.read(name, scope)

    for name, df in zip(
        names, run_concurrently(lake.spark, write_model, names), strict=True
    ):
        models[name] = df


def rebuild_stale_seasons(lake: Lake) -> None:
    """Incrementally rebuild stored models for seasons whose raw data changed since the last build.

    Every mart's key includes the season, so the result matches a full rebuild. Marts that are missing or only
    partially stored are built in full.
    """
    _build_if_missing(lake)
    if not lake.has(ingest.STALE_SEASONS):
        return
    stale_scope = Scope(lake.read(ingest.STALE_SEASONS))
    if not stale_scope.is_empty:
        _build_models(lake, SEASON_MODELS, stale_scope, NON_LAP_STAGING_MODELS)
        series_scope = stale_scope.widened_to(SERIES_KEY)
        write_models(
            Models(lake.within(series_scope)).keep("stg_qualifying"),
            lake,
            SERIES_MODELS,
            series_scope,
        )
        _mark_fresh(lake)


def rebuild_affected_seasons(lake: Lake, responses_df: DataFrame) -> DataFrame:
    """Merge new deliveries, refresh the marts for affected seasons, and return a change summary per season."""
    _build_if_missing(lake)
    changes_df = ingest.merge_deliveries(lake, responses_df)
    affected_seasons = Scope(changes_df.selectExpr(*SEASON_KEY))
    before_df = materialize(_verdicts(lake, affected_seasons, "before"))
    rebuild_stale_seasons(lake)

    snapshots_df = union_all([before_df, _verdicts(lake, affected_seasons, "after")])
    verdict_changes_df = aggregate(
        aggregate(
            snapshots_df, PAIRING_KEY, "max(before) AS before", "max(after) AS after"
        ),
        SEASON_KEY,
        "count(before) AS pairings_before",
        "count(after) AS pairings_after",
        "count_if(before != after) AS verdicts_changed",
    )
    counts_df = count_per_key(
        SEASON_KEY,
        loads_changed=changes_df,
        race_pairs=lake.read_around("mart_race_h2h", affected_seasons),
        pace_laps=lake.read_around("mart_lap_pace", affected_seasons),
    )
    return (
        counts_df.filter("loads_changed > 0")
        .join(verdict_changes_df, SEASON_KEY, "left")
        .fillna(0)
    )


def _build_models(
    lake: Lake,
    names: Sequence[str],
    scope: Scope | None = None,
    staged: Sequence[str] = STAGING_MODELS,
) -> Models:
    """Build and store models from the raw tables, parsing each feed once. Only the checks need laps in ``staged``."""
    models = Models(lake.within(scope)).keep(*staged).keep("mart_lap_pace")
    write_models(
        models, lake, [name for name in names if name not in SUMMARY_MARTS], scope
    )
    write_models(models, lake, SUMMARY_MARTS, scope)
    return models


def _build_if_missing(lake: Lake) -> None:
    if not all(map(lake.has, FEED_MODELS)):
        _build_models(lake, FEED_MODELS, staged=NON_LAP_STAGING_MODELS)
        _mark_fresh(lake)


def _mark_fresh(lake: Lake, scope: Scope | None = None) -> None:
    if lake.has(ingest.STALE_SEASONS):
        lake.replace(
            ingest.STALE_SEASONS, lake.read(ingest.STALE_SEASONS).limit(0), scope
        )


def _verdicts(lake: Lake, season_scope: Scope, alias: str) -> DataFrame:
    summary_df = lake.read_around("mart_season_summary", season_scope)
    return summary_df.selectExpr(
        *PAIRING_KEY, f"struct({', '.join(VERDICT_CONDITIONS)}) AS {alias}"
    )


def _summarize_build(models: Models, failures_df: DataFrame) -> DataFrame:
    model_metadata = [
        (name, layer, sum(check.model == name for check in checks.ALL_CHECKS))
        for layer, names in LAYERS.items()
        for name in names
    ]
    counts_df = count_per_key(
        ["model"],
        row_count=union_all(
            models[name].selectExpr(f"'{name}' AS model")
            for name, _, _ in model_metadata
        ),
        failed=failures_df.selectExpr(*checks.CHECK_KEY).distinct(),
    )
    summary_df = literal_rows(
        models.spark, model_metadata, "model", "layer", "checks"
    ).join(counts_df, "model", "left")
    return summary_df.fillna(0).selectExpr(
        "model", "layer", "row_count", "checks", "int(failed) AS failed_checks"
    )

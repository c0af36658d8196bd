"""Race scores, clean laps and session pace, updated incrementally from streams of raw rows.

JSON is parsed once, at ingestion. The logs store typed rows, with laps stored as arrays per driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stablemate.keys import CAR, LAP_ARRAY_COLUMNS, RACE, SEASON_KEY, DRIVER_RACE_KEY
from stablemate.operators import head_to_head, loads, pace, sessions, staging
from stablemate.operators.reports import races
from stablemate.sources import scratch
from stablemate.sources.lake import Lake
from stablemate.sources.layout import Scope
from stablemate.streaming.batches import Log, follow

RACE_OUTCOMES = "live_race_outcomes"
RACE_SCORES = "live_race_scores"
LAP_PACE = "live_lap_pace"
SESSION_PACE = "live_session_pace"

RESULTS_LOG = Log("streamed_results", RACE, loads.newest_entries)
LAPS_LOG = Log("streamed_lap_lists", RACE, loads.newest_entries)
SESSION_LAPS_LOG = Log(
    "streamed_session_laps", [*CAR, "record_number"], sessions.current_records
)


def follow_race_scores(
    raw_results: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain each pairing's score in ``live_race_scores``. Pairings found only in superseded loads are deleted.

    Outcomes are recomputed only for the affected races. Their seasons' scores are then summed from the stored outcomes.
    """

    def process_batch(entries_df: DataFrame, batch_scope: Scope) -> None:
        results_df = staging.deduplicate_results(loads.newest_entries(entries_df))
        lake.replace(RACE_OUTCOMES, head_to_head.race_outcomes(results_df), batch_scope)
        season_scope = batch_scope.widened_to(SEASON_KEY)
        lake.replace(
            RACE_SCORES,
            races.compute_scores(lake.read(RACE_OUTCOMES, season_scope)),
            season_scope,
        )

    return follow(
        staging.parse_result_entries(raw_results),
        lake,
        RESULTS_LOG,
        process_batch,
        interval,
    )


def follow_lap_pace(
    raw_laps: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_lap_pace`` with the clean laps of every driver in the lake's ``raw_results``.

    Any new lap can shift its race's median, so all laps of an affected race are re-evaluated.
    """

    def process_batch(entries_df: DataFrame, batch_scope: Scope) -> None:
        entrants_df = staging.results(lake.read("raw_results", batch_scope)).selectExpr(
            *DRIVER_RACE_KEY, *pace.ENTRANT_COLUMNS
        )
        with scratch.held(lake.spark, entrants_df) as entrants_df:
            laps_df = staging.get_current_laps(
                entries_df, entrants_df, loads.latest_loads_from_entries(entries_df)
            )
            lake.replace(
                LAP_PACE,
                pace.clean_laps(laps_df, entrants_df),
                batch_scope,
                lists=LAP_ARRAY_COLUMNS,
            )

    return follow(
        staging.parse_lap_entries(raw_laps), lake, LAPS_LOG, process_batch, interval
    )


def follow_session_pace(
    records: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain each session's five-minute aggregates in ``live_session_pace``. A correction can empty a window.

    Only windows that contain any version of an incoming lap are recomputed.
    """

    def process_batch(versions_df: DataFrame, batch_scope: Scope) -> None:
        window_keys_df = (
            versions_df.filter("window_start IS NOT NULL")
            .selectExpr(*sessions.WINDOW_KEY)
            .distinct()
        )
        with scratch.held(lake.spark, window_keys_df) as window_keys_df:
            window_scope = Scope(window_keys_df)
            log_df = lake.read_around(
                SESSION_LAPS_LOG.table, batch_scope.widened_to(["session_key"])
            )
            candidates_df = log_df.join(
                window_scope.inside(log_df), SESSION_LAPS_LOG.keys, "left_semi"
            )
            laps_df = window_scope.inside(sessions.current_records(candidates_df))
            lake.replace(
                SESSION_PACE, sessions.compute_windowed_pace(laps_df), window_scope
            )

    return follow(
        sessions.assign_lap_windows(records),
        lake,
        SESSION_LAPS_LOG,
        process_batch,
        interval,
    )

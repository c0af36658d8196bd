"""Load records from the second timing source into one keyed table per record type."""

from pyspark.sql import DataFrame

from stablemate.operators import sessions, staging, tyres
from stablemate.operators.relational import union_all
from stablemate.session import run_concurrently
from stablemate.sources.lake import Lake
from stablemate.sources.layout import Scope

RECORD_TABLES = {
    "lap": "session_laps",
    "stint": "session_stints",
    "pit": "session_pit_stops",
}
STINT_PACE_TABLE = "mart_stint_pace"


def load_session_records(
    lake: Lake, records_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Upsert race session records, keeping the latest version of each, and return all stored records."""

    def upsert(record_type: str) -> DataFrame:
        table = RECORD_TABLES[record_type]
        incoming_df = records_df.filter(f"record_type = '{record_type}'")
        affected_sessions = Scope(incoming_df.selectExpr("session_key"))
        upsert_df = sessions.get_race_records(incoming_df, sessions_df)
        if lake.has(table):
            upsert_df = sessions.current_records(
                lake.read(table, affected_sessions).unionByName(upsert_df)
            )
        lake.replace(table, upsert_df, affected_sessions)
        return lake.read(table)

    return union_all(run_concurrently(lake.spark, upsert, RECORD_TABLES))


def build_stint_pace(lake: Lake) -> DataFrame:
    """Rebuild ``mart_stint_pace`` (each driver's clean laps by stint and compound) from both timing sources."""
    sessions_df = lake.read("raw_sessions")
    records_df = union_all(
        map(
            lake.read,
            ["raw_session_records", *filter(lake.has, RECORD_TABLES.values())],
        )
    )
    laps_df = sessions.get_clean_stint_laps(
        sessions.get_race_records(records_df, sessions_df)
    )
    bridge_df = sessions.build_session_bridge(
        sessions_df, staging.schedule(lake.read("raw_schedule"))
    )
    lake.write(
        STINT_PACE_TABLE,
        tyres.enrich_stint_laps(
            laps_df, bridge_df, staging.cars(lake.read("raw_results"))
        ),
    )
    return lake.read(STINT_PACE_TABLE)

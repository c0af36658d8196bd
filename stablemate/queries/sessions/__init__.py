"""Queries over session data from the secondary timing source."""

from pyspark.sql import DataFrame, SparkSession

from stablemate.jobs.session_records import build_stint_pace, load_session_records
from stablemate.operators import sessions, tyres
from stablemate.plans.models import Models
from stablemate.sources.lake import Lake, open_tables


def session_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number race sessions by date within each season."""
    return sessions.number_race_sessions(
        open_tables(spark, data_dir).read("raw_sessions").drop("circuit_id")
    )


def session_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each race session to its official round and flag mismatches with date-based numbering."""
    tables = open_tables(spark, data_dir)
    return sessions.build_session_bridge(
        tables.read("raw_sessions"), Models(tables).stg_schedule
    )


def session_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load race sessions' lap, stint and pit records into keyed tables, and return their contents."""
    tables = open_tables(spark, data_dir)
    return load_session_records(
        Lake.temporary(spark),
        tables.read("raw_session_records"),
        tables.read("raw_sessions"),
    )


def stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tyre degradation for each race stint, in seconds lost per clean lap."""
    tables = open_tables(spark, data_dir)
    records = sessions.get_race_records(
        tables.read("raw_session_records"), tables.read("raw_sessions")
    )
    return sessions.compute_stint_degradation(records)


def tyre_management_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which teammate had lower tyre degradation on the same compound in each race."""
    return tyres.compare_tyre_management(
        build_stint_pace(Lake.temporary(spark, data_dir))
    )

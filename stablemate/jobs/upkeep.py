"""Raw table maintenance: archive or quarantine rows that no model reads, and record values that staging rejects."""

import logging

from pyspark.sql import DataFrame

from stablemate.joins import skew_aware_join
from stablemate.keys import RACE, SEASON_KEY
from stablemate.operators import loads, rejects
from stablemate.operators.relational import aggregate, union_all
from stablemate.session import run_concurrently
from stablemate.sources import scratch
from stablemate.sources.lake import Lake
from stablemate.sources.layout import Scope
from stablemate.sources.schemas import FEEDS, raw_table_name

logger = logging.getLogger(__name__)

REJECTS_TABLE = "staging_rejects"
DESTINATIONS = ("archive", "quarantine")
RAW_ROW_KEY = [*RACE, "_ingested_at", "_source_file"]


def compact_raw_tables(lake: Lake) -> DataFrame:
    """Deduplicate the raw tables and move out rows that are not part of a current load. Models are unaffected.

    Superseded loads go to ``archive_<feed>`` and invalid rows to ``quarantine_<feed>``, with a ``reason``. Rows are
    appended there, if absent, before removal from the raw table, so a restart causes no data loss or duplicates. Only
    partitions with rows to remove are rewritten. Returns the destination of every row.
    """
    run_concurrently(lake.spark, lambda feed: _compact_feed(lake, feed), FEEDS)
    return union_all(_summarize_row_destinations(lake, feed) for feed in FEEDS)


def record_rejects(lake: Lake) -> DataFrame:
    """Overwrite ``staging_rejects`` with the current rejects and return counts by feed and problem."""
    lake.write(REJECTS_TABLE, rejects.find_feed_issues(lake.read))
    counts_df = aggregate(
        lake.read(REJECTS_TABLE), ["feed", "problem"], "count(*) AS findings"
    ).orderBy("feed", "problem")
    for feed, problem, reject_count in counts_df.collect():
        logger.info("Rejects in %s: %d %s.", feed, reject_count, problem)
    return counts_df


def _compact_feed(lake: Lake, feed: str) -> None:
    raw_df = lake.read(raw_table_name(feed))
    with scratch.held(
        lake.spark,
        _find_removable_rows(raw_df, SEASON_KEY if feed == "schedule" else RACE),
    ) as removable_df:
        race_scope = Scope(removable_df.selectExpr(*RACE))
        classified_df = _with_payload_digest(
            lake.read(raw_table_name(feed), race_scope).distinct()
        ).join(removable_df, [*RAW_ROW_KEY, "_digest"], "left")
        with scratch.held(lake.spark, classified_df) as classified_df:
            for destination, predicate in zip(
                DESTINATIONS,
                ("reason = 'replaced'", "reason != 'replaced'"),
                strict=True,
            ):
                _append_new_rows(
                    lake,
                    f"{destination}_{feed}",
                    classified_df.filter(predicate),
                    race_scope,
                    [*raw_df.columns, "reason"],
                )
            lake.replace(
                raw_table_name(feed),
                classified_df.filter("reason IS NULL").selectExpr(*raw_df.columns),
                race_scope,
            )


def _with_payload_digest(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr("*", "xxhash64(raw_data, raw_data IS NULL) AS _digest")


def _find_removable_rows(raw_df: DataFrame, load_key: list[str]) -> DataFrame:
    """Return the key, payload digest and ``reason`` of superseded, invalid or duplicated rows."""
    invalid_reason = r"""CASE WHEN raw_data IS NULL THEN 'missing'
                    WHEN raw_data RLIKE r'\A[ \t\n\r]*\[[ \t\n\r]*\][ \t\n\r]*\z' THEN 'empty' ELSE 'malformed' END"""
    entry_counts_df = loads.count_entries(
        _with_payload_digest(raw_df).selectExpr("*", f"{invalid_reason} AS flaw")
    )
    deduped_df = aggregate(
        entry_counts_df, entry_counts_df.columns, "count(*) AS copies"
    )
    latest_loads_df = aggregate(
        deduped_df, load_key, f"max({loads.USABLE_INGESTED_AT}) AS loaded_at"
    )
    reason = "CASE WHEN entries IS NULL THEN flaw WHEN _ingested_at < loaded_at THEN 'replaced' END"
    classified_df = skew_aware_join(deduped_df, latest_loads_df, load_key).selectExpr(
        "*", f"{reason} AS reason"
    )
    return classified_df.filter("reason IS NOT NULL OR copies > 1").selectExpr(
        *RAW_ROW_KEY, "_digest", "reason"
    )


def _append_new_rows(
    lake: Lake, table: str, df: DataFrame, race_scope: Scope, columns: list[str]
) -> None:
    if lake.has(table):
        df = df.join(
            _with_payload_digest(lake.read_around(table, race_scope)),
            [*RAW_ROW_KEY, "_digest"],
            "left_anti",
        )
    if not (lake.has(table) and df.isEmpty()):
        lake.append(table, df.selectExpr(*columns))


def _summarize_row_destinations(lake: Lake, feed: str) -> DataFrame:
    tables = {
        "kept": raw_table_name(feed),
        **{destination: f"{destination}_{feed}" for destination in DESTINATIONS},
    }
    combined_df = union_all(
        lake.read(table).selectExpr("*", f"'{destination}' AS destination")
        for destination, table in tables.items()
    )
    entry_counts_df = loads.count_entries(
        combined_df.selectExpr(
            "*", "coalesce(octet_length(raw_data), 0L) AS payload_bytes"
        )
    )
    return entry_counts_df.selectExpr(
        f"'{feed}' AS feed",
        *RAW_ROW_KEY,
        "destination",
        "reason",
        "coalesce(entries, 0L) AS entries",
        "payload_bytes",
    )

"""The malformed payloads and values in this module are synthetic test data."""

from stablemate.jobs import upkeep
from tests.support.compare import rows
from tests.support.feeds import (
    day,
    finished,
    make_schedule_entry,
    qualified,
    make_standings_entry,
    stopped,
    make_lap_entries,
)
from tests.support.stops import list_data_files, stopping_at


def test_compaction_routes_each_row_exactly_once_after_interruption(tables, lake_of):
    for part in "aab":
        tables.load("results", 1, '[{},{"é":1}]', at=2, part=part)
    tables.load("results", 1, "[{}]", at=1)
    for ingestion_day, payload in enumerate([None, " [ ]\n", "[{}", "[1]"], start=3):
        tables.load("results", 1, payload, at=ingestion_day)
    tables.load("results", 2, "[]", at=7)
    tables.load("schedule", 0, "[{}]", at=8)
    tables.load("schedule", 5, "[{}]", at=9)
    lake = lake_of(tables)

    with stopping_at("replace", "raw_results"):
        upkeep.compact_raw_tables(lake)
    report_df = upkeep.compact_raw_tables(lake)

    assert rows(
        report_df, "_ingested_at", "destination", "reason", "entries", "payload_bytes"
    ) == [
        (day(1), "archive", "replaced", 1, 4),
        (day(2), "kept", None, 2, 13),
        (day(2), "kept", None, 2, 13),
        (day(3), "quarantine", "missing", 0, 0),
        (day(4), "quarantine", "empty", 0, 5),
        (day(5), "quarantine", "malformed", 0, 3),
        (day(6), "quarantine", "malformed", 0, 3),
        (day(7), "quarantine", "empty", 0, 2),
        (day(8), "archive", "replaced", 1, 4),
        (day(9), "kept", None, 1, 4),
    ]
    files_before_rerun = list_data_files(lake, "*")
    upkeep.compact_raw_tables(lake)
    assert list_data_files(lake, "*") == files_before_rerun


def test_rejects_record_every_value_dropped_or_misparsed_by_staging(tables, lake_of):
    tables.load(
        "qualifying",
        1,
        [
            qualified("a_zed", "1:23.4", "59.123", ""),
            qualified("b_ann", "99999:00.000"),
        ],
    )
    tables.load("results", 1, [finished("a_zed", grid="old")], at=0)
    tables.load(
        "results",
        1,
        [finished("a_zed", position="NC", points=0.5, laps=None), {}],
        at=1,
        part="a",
    )
    for _ in range(2):
        tables.load(
            "results",
            1,
            [finished("a_zed", grid="x"), {}, finished("b_ann", points="n/a")],
            at=1,
            part="b",
        )
    tables.load(
        "driver_standings", 1, [make_standings_entry("a_zed", 1) | {"wins": 1.5}]
    )
    tables.load(
        "laps",
        1,
        make_lap_entries("a_zed", "1:30.000", "1:02:03.456")
        + [{"lap_number": "02", "driver_id": "a_zed"}],
    )
    tables.load(
        "pit_stops",
        1,
        [stopped("a_zed", 1, 2, "1:03.2"), stopped("a_zed", 2, 4, "1:02:03.456")],
    )
    tables.load(
        "schedule",
        0,
        [
            make_schedule_entry(1, "Northport", "2026-02-30"),
            make_schedule_entry(1, "Eastvale", "2026-03-08"),
        ],
    )
    lake = lake_of(tables)

    reject_counts_df = upkeep.record_rejects(lake)

    assert rows(lake.read(upkeep.REJECTS_TABLE).drop("series_id", "season")) == [
        ("driver_standings", 1, 1, "wins", "a_zed", "unreadable", "1.5"),
        ("laps", 1, 2, "time", "a_zed", "misread", "1:02:03.456"),
        ("laps", 1, 3, "entry", "a_zed", "repeated", None),
        ("pit_stops", 1, 2, "duration", "a_zed", "misread", "1:02:03.456"),
        ("qualifying", 1, 1, "Q1", "a_zed", "misread", "1:23.4"),
        ("qualifying", 1, 1, "Q2", "a_zed", "unreadable", "59.123"),
        ("qualifying", 1, 2, "Q1", "b_ann", "unreadable", "99999:00.000"),
        ("results", 1, 1, "position", "a_zed", "unreadable", "NC"),
        ("results", 1, 3, "entry", "a_zed", "repeated", None),
        ("results", 1, 4, "entry", None, "repeated", None),
        ("results", 1, 5, "points", "b_ann", "unreadable", "n/a"),
        ("schedule", 0, 1, "date", None, "unreadable", "2026-02-30"),
        ("schedule", 0, 2, "entry", None, "repeated", None),
    ]
    assert rows(reject_counts_df.filter("feed = 'results'")) == [
        ("results", "repeated", 2),
        ("results", "unreadable", 2),
    ]

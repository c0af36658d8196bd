import json

from stablemate.operators import loads
from tests.support.compare import rows
from tests.support.feeds import (
    day,
    finished,
    make_schedule_entry,
    qualified,
    make_lap_entries,
)
from tests.support.plans import NO_COALESCING, configured, largest_task_share


def test_later_load_fully_replaces_earlier_load(tables, models_of):
    tables.load("results", 1, [finished("a_zed", points=25), finished("b_ann")], at=1)
    tables.load("results", 1, [finished("a_zed", points=12.5)], at=400)

    assert rows(
        models_of(tables).stg_results, "driver_id", "points", "_ingested_at"
    ) == [("a_zed", 12.5, day(400))]


def test_invalid_payloads_do_not_replace_or_extend_valid_load(tables, models_of):
    # The malformed payloads are synthetic test data.
    valid_json = json.dumps([finished("b_ann")])
    tables.load("results", 1, [finished("a_zed")], at=1)
    tables.load("results", 1, valid_json[:-1], at=1, part="cut")
    tables.load(
        "results",
        1,
        valid_json.replace('"Constructor": {', '"Constructor": {]'),
        at=1,
        part="garbled",
    )
    for ingestion_day, payload in enumerate(
        [None, "[]", valid_json[:-1], valid_json[1:-1], f"{valid_json}]"], start=2
    ):
        tables.load("results", 1, payload, at=ingestion_day)

    assert rows(models_of(tables).stg_results, "driver_id") == [("a_zed",)]


def test_deduplication_keeps_first_entry_by_file_then_array_index(tables, models_of):
    entry_without_driver = {"points": "4"}
    tables.load("results", 1, [finished("a_zed", points=1), {"points": "5"}], part="b")
    tables.load(
        "results",
        1,
        [
            entry_without_driver,
            finished("a_zed", points=2),
            finished("a_zed", points=3),
        ],
        part="B",
    )
    tables.rows["raw_results"] *= 2

    assert rows(models_of(tables).stg_results, "driver_id", "points") == [
        ("a_zed", 2.0),
        (None, 4.0),
    ]


def test_best_time_uses_last_parseable_session_time(tables, models_of):
    slower_q3_entry = qualified("a_zed", "1:30.000", "1:29.500", "1:29.900")
    tables.load(
        "qualifying",
        1,
        [slower_q3_entry, qualified("b_ann", "1:30.100", "59.123", "999999:00.000")],
    )

    assert rows(models_of(tables).stg_qualifying, "driver_code", "best_time_ms") == [
        ("ANN", 90100),
        ("ZED", 89900),
    ]


def test_standings_use_first_listed_constructor(season):
    final_standings_df = season.stg_driver_standings.filter("round = 3")
    assert rows(final_standings_df, "driver_code", "constructor_id") == [
        ("COX", None),
        ("ZED", "beta"),
    ]


def test_schedule_is_replaced_per_season_regardless_of_load_round(tables, models_of):
    tables.load("schedule", 0, [make_schedule_entry(9, "Oldtown", "2026-03-01")], at=1)
    revised_schedule = [
        make_schedule_entry(1, "Northport", "soon", sprint=True),
        make_schedule_entry(104, "Farend", "2026-11-01"),
    ]
    tables.load("schedule", 5, revised_schedule, at=2)
    models = models_of(tables)

    assert rows(models.stg_schedule, "round", "is_sprint_round") == [
        (1, True),
        (104, False),
    ]
    assert rows(models.dim_races, "round_label") == [
        ("R01 Northport",),
        ("R10 Farend",),
    ]


def test_single_large_race_does_not_cause_partition_skew(spark, tables, models_of):
    for team_index in range(80):
        driver_ids = [f"{team_index}-{seat}_c{team_index}x{seat}" for seat in range(2)]
        tables.load(
            "results",
            1,
            [
                finished(driver_id, constructor=f"team{team_index}")
                for driver_id in driver_ids
            ],
            part=str(team_index),
        )
        tables.load(
            "laps",
            1,
            [
                lap
                for driver_id in driver_ids
                for lap in make_lap_entries(driver_id, "1:30.000", "1:31.000")
            ],
            part=str(team_index),
        )
    models = models_of(tables)

    with configured(
        spark, {**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        payloads_df = loads.current_rows(models.tables.read("raw_laps"))
        for df in (
            payloads_df,
            models.stg_laps,
            models.mart_lap_pace,
            models.mart_lap_pace_summary,
        ):
            assert largest_task_share(df) < 0.3

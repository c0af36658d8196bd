"""A small synthetic season whose expected results can be calculated by hand.

ZED and ANN drive for Alpha until COX replaces ANN for the third race. ZED has the smallest id, and so
is always driver 1 although that code sorts last.
"""

from tests.support.feeds import (
    SourceTables,
    finished,
    make_schedule_entry,
    qualified,
    make_standings_entry,
    stopped,
    make_lap_entries,
)


def build_example_season() -> SourceTables:
    tables = SourceTables()
    schedule = [
        make_schedule_entry(1, "Northport", "2026-03-08"),
        make_schedule_entry(2, "Eastvale", "2026-03-22", sprint=True),
        make_schedule_entry(3, "Southby", "2026-04-07"),
    ]
    tables.load("schedule", 0, schedule)

    zed = qualified("a_zed", "1:30.000", "1:29.500", "1:29.900")
    ann = qualified("b_ann", "1:30.100", "1:29.700", "")
    tables.load("qualifying", 1, [ann, zed])
    tables.load(
        "qualifying", 2, [qualified("a_zed", "1:20.000"), qualified("b_ann", "")]
    )
    tables.load(
        "qualifying",
        3,
        [qualified("a_zed", "1:25.000"), qualified("c_cox", "1:25.000")],
    )

    tables.load(
        "results",
        1,
        [finished("a_zed", 4, 1, 25), finished("b_ann", 2, 3, 15, "Lapped", 4)],
    )
    tables.load(
        "results",
        2,
        [finished("a_zed", 0, 18, 0, "Engine", 2), finished("b_ann", 5, 2, 18)],
    )
    tables.load(
        "results",
        3,
        [finished("a_zed", 1, 1, 25), finished("c_cox", 6, 19, 0, "Collision", 1)],
    )
    tables.load(
        "sprint_results",
        2,
        [finished("a_zed", 0, 5, 4, laps=3), finished("b_ann", 3, 1, 8, laps=3)],
    )

    tables.load(
        "driver_standings",
        1,
        [
            make_standings_entry("a_zed", 25, "beta", "alpha"),
            make_standings_entry("b_ann", 15, "alpha"),
        ],
    )
    tables.load(
        "driver_standings",
        2,
        [
            make_standings_entry("a_zed", 29, "beta", "alpha"),
            make_standings_entry("b_ann", 36, "alpha"),
        ],
    )
    tables.load(
        "driver_standings",
        3,
        [
            make_standings_entry("a_zed", 54, "beta", "alpha"),
            make_standings_entry("c_cox", 0),
        ],
    )

    first_stops = [stopped("a_zed", 1, 2, "22.500"), stopped("b_ann", 1, 2, "1:03.250")]
    tables.load(
        "pit_stops",
        1,
        [
            *first_stops,
            stopped("a_zed", 2, 4, "2:00.000"),
            stopped("b_ann", 2, 3, "21.000"),
        ],
    )

    zed_laps = make_lap_entries(
        "a_zed", "1:30.000", "1:31.000", "1:32.000", "1:33.000", "2:30.000"
    )
    tables.load(
        "laps",
        1,
        zed_laps + make_lap_entries("b_ann", "1:30.500", "1:31.500", "1:34.500", None),
    )
    return tables

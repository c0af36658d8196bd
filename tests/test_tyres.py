import json

import pytest

from stablemate.jobs.session_records import build_stint_pace
from stablemate.operators import tyres
from tests.support.compare import only, rows
from tests.support.feeds import SEASON, SERIES_ID, day, finished, make_schedule_entry


def test_teammates_are_compared_on_shared_compounds(tables, lake_of):
    tables.load("schedule", 0, [make_schedule_entry(4, "Northport", "2026-03-08")])
    tables.rows["raw_sessions"] = [
        (1, SERIES_ID, SEASON, "Race", "2026-03-08T14:00:00+00:00", "northport")
    ] * 2
    car_numbers = {
        "a_zed": "1",
        "b_ann": "2",
        "c_cox": "3",
        "d_dee": "3",
        "e_eve": "05",
    }
    tables.load(
        "results",
        4,
        [
            finished(driver_id) | {"number": car_number}
            for driver_id, car_number in car_numbers.items()
        ],
    )

    def add_stint(car_number, stint_number, compound, first_lap, *lap_times_s):
        stint_payload = {
            "compound": compound,
            "lap_start": first_lap,
            "lap_end": first_lap + len(lap_times_s) - 1,
        }
        records = [("stint", stint_number, stint_payload)]
        records += [
            ("lap", lap, {"lap_duration": duration})
            for lap, duration in enumerate(lap_times_s, first_lap)
        ]
        tables.rows["raw_session_records"] += [
            (1, record_type, car_number, record_number, json.dumps(payload), day(7))
            for record_type, record_number, payload in records
        ]

    add_stint(1, 1, "SOFT", 1, 90, 91, 92)
    add_stint(1, 2, "SOFT", 4, 95)
    add_stint(1, 3, "SOFT", 5, 90, 90.5, 300)
    add_stint(1, 4, "HARD", 8, 90, 90)
    add_stint(2, 1, "SOFT", 1, 90, 90.25)
    add_stint(2, 2, None, 3, 90, 90)
    add_stint(3, 1, "SOFT", 1, 90, 90)
    add_stint(5, 1, "SOFT", 1, 90, 90)

    stint_pace_df = build_stint_pace(lake_of(tables))

    assert rows(
        stint_pace_df.filter("stint_number = 3"),
        "round",
        "driver_id",
        "stint_lap",
        "lap_duration_s",
    ) == [
        (4, "a_zed", 1, 90),
        (4, "a_zed", 2, 90.5),
    ]
    assert list(only(tyres.compare_tyre_management(stint_pace_df)).values())[
        4:
    ] == pytest.approx(
        [
            "alpha",
            "SOFT",
            "a_zed",
            "b_ann",
            3,
            1,
            6,
            2,
            548.5 / 6,
            90.125,
            0.8,
            0.25,
            "b_ann",
        ]
    )

"""Tests against hand-calculated results, mostly for the example season in ``tests/support/season.py``."""

import random
from datetime import date
from fractions import Fraction

import pytest

from stablemate.keys import DRIVER_ID_COLUMNS, TEAM_SEASON_KEY
from stablemate.operators import recaps
from stablemate.queries import careers, reports, sessions
from tests.support.compare import rows
from tests.support.feeds import (
    SEASON,
    SERIES_ID,
    day,
    finished,
    make_schedule_entry,
    qualified,
    make_standings_entry,
)

# Expected rows omit the series, season, team, driver 1 code, both driver IDs and the round label.
EXAMPLE_SEASON_EXPECTED_ROWS = {
    "race_stats": [("ANN", 1, 1, 25, 33), ("COX", 1, 0, 25, 0)],
    "wins_by_driver": [
        ("ANN", "qualifying", "ANN", 1),
        ("ANN", "race", "ANN", 1),
        ("ANN", "race", "ZED", 1),
        ("COX", "race", "ZED", 1),
    ],
    "sprint_points_by_round": [("ANN", 2, 1, "ZED", 4), ("ANN", 2, 2, "ANN", 8)],
    "places_gained_stats": [("ANN", 3, -1, 3, -1), ("COX", 0, -13, 0, -13)],
    "pit_stats": [("ANN", 22.5, 63.25, 0, 0)],
    "pit_stops_by_driver": [
        ("ANN", 1, 1, 1, "ZED", 2, 22.5),
        ("ANN", 1, 1, 2, "ANN", 2, 63.25),
    ],
    "dnf_by_category": [("ANN", "ZED", "mechanical", 1), ("COX", "COX", "crash", 1)],
    "pace_by_round": [
        ("ANN", 1, "a_zed", "ZED", 4, 91.5, 90, 90.75, 92.25, 1.5, 1.291, 72.7),
        ("ANN", 1, "b_ann", "ANN", 3, 91.5, 90.5, 91, 93, 2, 2.082, 63.6),
        ("COX", 1, "a_zed", "ZED", 4, 91.5, 90, 90.75, 92.25, 1.5, 1.291, 72.7),
    ],
    "pace_consistency_stats": [("ANN", 72.7, 63.6, 1.291, 2.082)],
    "pace_averages": [
        ("ANN", "ANN", 63.6, 91.5),
        ("ANN", "ZED", 72.7, 91.5),
        ("COX", "ZED", 72.7, 91.5),
    ],
    "closing_points": [
        ("ANN", 1, 3, "ZED", 54),
        ("ANN", 2, 2, "ANN", 36),
        ("COX", 1, 3, "COX", 0),
        ("COX", 2, 3, "ZED", 54),
    ],
    "pairing_rounds": [
        (
            "ANN",
            1,
            True,
            False,
            True,
            200,
            "ANN",
            None,
            None,
            None,
            "ZED",
            4,
            2,
            1,
            3,
            25,
            15,
        ),
        (
            "ANN",
            2,
            True,
            True,
            True,
            None,
            "TIE",
            "ANN",
            5,
            1,
            "ANN",
            0,
            5,
            18,
            2,
            0,
            18,
        ),
        (
            "COX",
            3,
            True,
            False,
            True,
            0,
            "TIE",
            None,
            None,
            None,
            "ZED",
            1,
            6,
            1,
            19,
            25,
            0,
        ),
    ],
    "lap_pace_filtered": [
        ("ANN", 1, 1, "a_zed", "ZED", 90, 1),
        ("ANN", 1, 1, "b_ann", "ANN", 90.5, 1),
        ("ANN", 1, 2, "a_zed", "ZED", 91, 1),
        ("ANN", 1, 2, "b_ann", "ANN", 91.5, 1),
        ("ANN", 1, 3, "a_zed", "ZED", 92, 1),
        ("ANN", 1, 3, "b_ann", "ANN", 94.5, 1),
        ("ANN", 1, 4, "a_zed", "ZED", 93, 1),
    ],
}


@pytest.mark.parametrize("dataset", EXAMPLE_SEASON_EXPECTED_ROWS)
def test_example_season_reports_match_expected_rows(season, dataset):
    actual_df = season[dataset].drop(
        *TEAM_SEASON_KEY, "driver_1_code", *DRIVER_ID_COLUMNS, "round_label"
    )
    assert rows(actual_df) == EXAMPLE_SEASON_EXPECTED_ROWS[dataset]


def test_example_season_career_h2h_teammate_groups_and_available_rounds(
    spark, season_dir
):
    assert rows(careers.career_h2h(spark, season_dir)) == [
        ("a_zed", "b_ann", 2, 1, 2026, 2026, 1, 1, 25, 33, 0, 1, 200),
        ("a_zed", "c_cox", 1, 1, 2026, 2026, 1, 0, 25, 0, 0, 0, 0),
    ]
    groups = rows(careers.teammate_groups(spark, season_dir))
    assert groups == [
        ("a_zed", "a_zed", 3, 2),
        ("b_ann", "a_zed", 3, 1),
        ("c_cox", "a_zed", 3, 1),
    ]
    available_rounds = rows(
        reports.rounds_available(spark, season_dir), "driver_2_code", "round_label"
    )
    assert available_rounds == [
        ("ANN", "R01 Northport"),
        ("ANN", "R02 Eastvale"),
        ("COX", "R03 Southby"),
    ]


def test_places_gained_rounds_half_away_from_zero_and_closing_points_can_repeat_driver(
    tables, models_of
):
    for round_number in (1, 2, 3, 4):
        first_round_flag = int(round_number == 1)
        tables.load(
            "results",
            round_number,
            [
                finished("a_zed", 1, 1 + first_round_flag),
                finished("b_ann", 2, 2 - first_round_flag),
            ],
        )
        tables.load(
            "driver_standings",
            round_number,
            [
                make_standings_entry("a_zed", 10 * round_number),
                *[make_standings_entry("b_ann", 25)] * first_round_flag,
            ],
        )
    models = models_of(tables)

    assert [row[5:] for row in rows(models.places_gained_stats)] == [(-0.3, 0.3, 0, 1)]
    assert [row[5:] for row in rows(models.closing_points)] == [
        (1, 4, "ZED", 40),
        (2, 3, "ZED", 30),
    ]


def test_race_sessions_are_numbered_by_date_and_matched_by_circuit_and_day(
    spark, tables, tmp_path
):
    tables.load(
        "schedule",
        0,
        [
            make_schedule_entry(1, "Northport", "2026-03-08"),
            make_schedule_entry(3, "Southby", "2026-04-07"),
        ],
    )
    session_rows = [
        (50, "Race", "2026-03-08T14:00:00+00:00", "northport"),
        (50, "Race", "2026-03-08T14:00:00+00:00", "northport"),
        (45, "RACE", "2026-03-22T14:00:00+00:00", "eastvale"),
        (40, "Race", "2026-04-07T14:00:00+00:00", "southby"),
        (30, "Race", "2026-04-08T14:00:00+00:00", "southby"),
        (20, "Race", None, "southby"),
    ]
    tables.rows["raw_sessions"] = [
        (session_key, SERIES_ID, SEASON, *rest) for session_key, *rest in session_rows
    ]
    data_dir = tables.write(tmp_path)

    expected = [
        (20, 4, None, "unmatched"),
        (30, 3, None, "unmatched"),
        (40, 2, 3, "differs"),
        (50, 1, 1, "agrees"),
    ]
    assert (
        rows(sessions.session_bridge(spark, data_dir).drop("series_id", "season"))
        == expected
    )
    assert rows(
        sessions.session_rounds(spark, data_dir), "session_key", "derived_round"
    ) == [row[:2] for row in expected]


def test_recap_format_check_reports_each_violation(tables, models_of):
    # The recap texts and the model name are synthetic test data.
    valid_recap = "<b>Qualifying</b><b>Race Day</b><b>Key Moment</b><b>Verdict</b>young"
    texts = [
        valid_recap,
        f"{valid_recap} YOUR.",
        f"```{valid_recap}",
        valid_recap.replace("Verdict", "verdict"),
        valid_recap + " on" * 144,
        None,
    ]
    tables.rows["raw_season_narratives"] = [
        (index, SEASON, "alpha", "ZED", "ANN", text, "quill-1", "0", day(0))
        for index, text in enumerate(texts)
    ]
    assert [
        row[6:]
        for row in rows(
            recaps.check_recap_format(models_of(tables).mart_season_narrative)
        )
    ] == [
        (7, False, False, [], True),
        (8, True, False, [], False),
        (8, False, True, [], False),
        (7, False, False, ["Verdict"], False),
        (151, False, False, [], False),
        (0, False, False, ["Qualifying", "Race Day", "Key Moment", "Verdict"], False),
    ]


def test_qualifying_change_point_is_earliest_split_with_minimum_squared_error(
    spark, tables, tmp_path
):
    rng = random.Random(1)
    season_gaps = [[-3, -1, 4, 2, 3], [5, 5, 5, 5, 5], [1, 2, 3]]
    season_gaps += [
        [rng.randint(-2, 2) for _ in range(rng.randint(4, 9))] for _ in range(60)
    ]
    for series_id, gaps in enumerate(season_gaps):
        for index, gap in enumerate(gaps):
            entries = [
                qualified("a_zed", f"1:30.{500 + gap}"),
                qualified("b_ann", "1:30.500"),
            ]
            tables.load("qualifying", 2 * index, entries, series_id=series_id)

    def sum_squared_errors(segment):
        return sum((gap - Fraction(sum(segment), len(segment))) ** 2 for gap in segment)

    actual = [
        row[5:] for row in rows(reports.quali_form_shift(spark, tables.write(tmp_path)))
    ]

    assert actual[:3] == [
        (5, 4, -2, 3, 5, True),
        (5, 4, 5, 5, 0, False),
        (3, None, None, None, None, None),
    ]
    for gaps, (_, shift_round, *_) in zip(season_gaps[3:], actual[3:], strict=True):
        assert shift_round == 2 * min(
            range(2, len(gaps) - 1),
            key=lambda k: sum_squared_errors(gaps[:k]) + sum_squared_errors(gaps[k:]),
        )

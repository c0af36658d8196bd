from stablemate.operators.season import VERDICT_CONDITIONS
from tests.support.compare import only, rows
from tests.support.feeds import finished, qualified, stopped, make_lap_entries


def test_qualifying_distinguishes_missing_time_from_tie(season):
    assert rows(
        season.mart_qualifying_h2h,
        "round_label",
        "gap_ms",
        "faster_driver_code",
        "both_set_time",
    ) == [
        ("R01 Northport", 200, "ANN", True),
        ("R02 Eastvale", None, "TIE", False),
        ("R03 Southby", 0, "TIE", True),
    ]


def test_h2h_reports_winners_dnf_categories_and_signed_position_changes(season):
    columns = (
        "driver_1_dnf_category",
        "driver_2_dnf_category",
        "driver_1_places_gained",
        "driver_2_places_gained",
    )
    assert rows(season.mart_race_h2h, "round", "race_winner_code", *columns) == [
        (1, "ZED", "finished", "finished", -3, 1),
        (2, "ANN", "mechanical", "finished", 18, -3),
        (3, "ZED", "finished", "crash", 0, 13),
    ]
    assert rows(season.mart_sprint_h2h, "sprint_winner_code", *columns) == [
        ("ANN", "finished", "finished", 5, -2)
    ]


def test_lap_count_breaks_ties_for_equal_or_null_finish_positions(tables, models_of):
    tables.load(
        "results",
        1,
        [finished("a_zed", position=3, laps=4), finished("b_ann", position=3, laps=5)],
    )
    tables.load(
        "results",
        2,
        [
            finished("a_zed", position="NC", laps=6),
            finished("b_ann", position=1, laps=5),
        ],
    )
    tables.load(
        "results", 3, [finished("a_zed", position=None, laps=None), finished("b_ann")]
    )
    tables.load(
        "results", 4, [finished("a_", position=1), finished("b_ann", position=2)]
    )

    winners = rows(
        models_of(tables).mart_race_h2h, "round", "race_winner_code", "round_label"
    )

    assert winners == [
        (1, "ANN", None),
        (2, "ZED", None),
        (3, "TIE", None),
        (4, None, None),
    ]


def test_pairs_all_teammate_combinations_and_excludes_unmatched_drivers(
    tables, models_of
):
    unmatched_entries = [
        finished("d_dee", constructor="beta"),
        *(finished(driver_id, constructor=None) for driver_id in ("e_eve", "f_fay")),
    ]
    tables.load(
        "results",
        1,
        [finished("c_cox"), finished("a_zed"), finished("b_ann"), *unmatched_entries],
    )

    pairs = rows(models_of(tables).mart_race_h2h, "driver_1_code", "driver_2_code")

    assert pairs == [("ANN", "COX"), ("ZED", "ANN"), ("ZED", "COX")]


def test_pit_stop_h2h_excludes_pair_with_two_minute_stop(season):
    stops = rows(
        season.mart_pit_stop_h2h,
        "pit_duration_diff_s",
        "pitted_first_code",
        "faster_pit_code",
    )
    assert stops == [(-40.75, "SAME", "ZED")]


def test_lap_pace_summary_matches_expected_values(season):
    metric_columns = [
        f"{stat}_lap_s" for stat in ("avg", "median", "stddev", "p25", "p75")
    ]
    assert rows(
        season.mart_lap_pace_summary,
        "driver_code",
        "lap_count",
        *metric_columns,
        "iqr_s",
        "consistency_score",
    ) == [
        ("ANN", 3, 92.167, 91.5, 2.082, 91.0, 93.0, 2.0, 63.6),
        ("ZED", 4, 91.5, 91.5, 1.291, 90.75, 92.25, 1.5, 72.7),
    ]


def test_outlier_threshold_is_inclusive_and_ignores_drivers_without_results(
    tables, models_of
):
    tables.load("results", 1, [finished("a_zed")])
    zed_laps = make_lap_entries(
        "a_zed", "0:01.000", "1:20.002", "1:20.002", "2:00.003", "2:00.004"
    )
    tables.load("laps", 1, zed_laps + make_lap_entries("stray", *["9:00.000"] * 9))

    assert rows(models_of(tables).mart_lap_pace, "lap_time_s") == [
        (1.0,),
        (80.002,),
        (80.002,),
        (120.003,),
    ]


def test_pace_metrics_round_half_up_and_are_null_with_too_few_laps(tables, models_of):
    tables.load("results", 1, [finished("a_zed"), finished("b_ann")])
    tables.load(
        "laps",
        1,
        make_lap_entries("a_zed", "1:30.007", "1:30.007", "1:30.007", "1:30.008")
        + make_lap_entries("b_ann", "0:00.000"),
    )

    summary_rows = rows(
        models_of(tables).mart_lap_pace_summary,
        "driver_code",
        "stddev_lap_s",
        "consistency_score",
    )

    assert summary_rows == [("ANN", None, None), ("ZED", 0.001, 100.0)]


def test_season_summary_matches_expected_values(season):
    summary_df = season.mart_season_summary
    assert rows(summary_df, "driver_2_code", *VERDICT_CONDITIONS) == [
        ("ANN", "ANN", "TIE", "ANN", "ANN", "ZED", "ANN", "ZED"),
        ("COX", "TIE", "ZED", "ZED", "ZED", "TIE", "TIE", "TIE"),
    ]
    metric_columns = (
        "d1_total_points",
        "d2_total_points",
        "d1_avg_pit",
        "d2_avg_pit",
        "d2_sprint_points",
        "total_rounds",
    )
    assert rows(summary_df, *metric_columns) == [
        (25.0, 0.0, 0.0, 0.0, 0.0, 1),
        (25.0, 33.0, 22.5, 63.25, 8.0, 2),
    ]


def test_verdicts_use_exact_sums_and_rounded_means_and_require_race_results(
    tables, models_of
):
    tables.load(
        "results", 1, [finished("a_zed", points=0.1), finished("b_ann", points=0.3)]
    )
    tables.load(
        "results", 2, [finished("a_zed", points=0.2), finished("b_ann", points=None)]
    )
    tables.load(
        "pit_stops",
        1,
        [stopped("a_zed", 1, 9, "22.005"), stopped("b_ann", 1, 9, "22.014")],
    )
    tables.load(
        "qualifying",
        3,
        [qualified("a_zed", "1:20.000"), qualified("c_cox", "1:21.000")],
    )

    summary_row = only(models_of(tables).mart_season_summary)

    assert (
        summary_row["driver_2_code"],
        summary_row["points_verdict"],
        summary_row["pit_verdict"],
    ) == ("ANN", "TIE", "TIE")

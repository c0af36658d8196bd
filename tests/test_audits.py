from datetime import date

from stablemate.operators import audits, checks, loads
from stablemate.sources.schemas import RACE_FEEDS
from tests.support.compare import rows
from tests.support.feeds import day, finished


def test_feeds_are_reported_missing_only_after_race_day(season):
    feeds_df = loads.union_feeds(season.tables.read, RACE_FEEDS)
    coverage_df = audits.feed_coverage(feeds_df, season.stg_schedule, date(2026, 4, 7))
    assert rows(coverage_df, "round", "missing_feeds") == [
        (1, []),
        (2, ["laps", "pit_stops"]),
        (3, []),
    ]


def test_corrections_compare_latest_two_valid_loads(spark, tables):
    id_only_entry = {"Driver": {"driverId": "e_eve"}}
    tables.load("results", 1, [finished("z_old")], at=1)
    tables.load(
        "results",
        1,
        [finished("a_zed", points=25), finished("b_ann"), finished("c_cox", grid=1)],
        at=2,
    )
    tables.load("results", 1, "[]", at=3)
    tables.load(
        "results",
        1,
        [finished("a_zed", points=None), finished("c_cox", grid=9), id_only_entry],
        at=4,
    )
    tables.load("results", 2, [finished("a_zed")])

    corrections_df = audits.result_corrections(tables.frame(spark, "raw_results"))

    assert rows(
        corrections_df,
        "driver_id",
        "change_type",
        "old_points",
        "new_points",
        "old_loaded_at",
    ) == [
        ("a_zed", "changed", 25.0, None, day(2)),
        ("b_ann", "removed", 0.0, None, day(2)),
        ("e_eve", "added", None, None, day(2)),
    ]


def test_reconciliation_detects_points_deductions(season):
    standings_df = season.stg_driver_standings
    reconciliation_df = audits.standings_reconciliation(
        standings_df, season.stg_results, season.stg_sprint_results
    )
    assert rows(
        reconciliation_df.filter("NOT agrees"), "round", "driver_id", "difference"
    ) == [(2, "b_ann", -5.0)]


def test_near_matches_normalize_only_ascii_case_and_surrounding_spaces(spark):
    results_df = spark.createDataFrame(
        [(1, " engine "), (1, "ÉCLAT"), (1, "Engine")],
        "series_id BIGINT, status STRING",
    )
    statuses_df = spark.createDataFrame(
        [("Engine",), ("ENGINE",), ("éclat",)], "status STRING"
    )

    unmapped_df = audits.unmapped_statuses(results_df, results_df.limit(0), statuses_df)

    assert rows(unmapped_df, "status", "near_match") == [
        (" engine ", "ENGINE"),
        ("ÉCLAT", None),
    ]


def test_shared_lookup_failure_is_counted_for_every_series(spark):
    models = {
        "dim_dnf_status": spark.createDataFrame([("Engine",)] * 3, "status STRING"),
        "dim_drivers": spark.createDataFrame(
            [(1, "a"), (1, "a"), (2, "a")], "series_id BIGINT, driver_id STRING"
        ),
    }
    failures_df = checks.failures(
        models, [check for check in checks.ALL_CHECKS if check.model in models]
    )

    assert rows(
        checks.failed_checks_by_series(failures_df, spark.range(1, 3).toDF("series_id"))
    ) == [(1, 2), (2, 1)]

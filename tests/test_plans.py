"""Test the physical plan properties that determine scalability on a cluster."""

import re

import pytest

from stablemate.operators.reports.selection import Selection
from stablemate.plans.models import MARTS
from stablemate.plans.reports import REPORTS, Reports
from stablemate.queries.reports import lap_pace_filtered
from tests.support.feeds import finished, make_lap_entries
from tests.support.plans import (
    NO_COALESCING,
    configured,
    collect_plan_metrics,
    largest_task_share,
    plan,
)


@pytest.fixture(scope="module")
def reports(spark, sample_dir):
    return Reports.over(spark, sample_dir)


def scanned_tables(plan_text):
    return set(re.findall(r"(\w+)\.parquet", plan_text))


@pytest.mark.parametrize("dataset", [*MARTS, *REPORTS])
def test_plans_avoid_quadratic_joins_single_partitions_and_python_udfs(
    reports, dataset
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|InArrow",
        plan(reports[dataset]),
    )


@pytest.mark.parametrize(
    "dataset", ["mart_qualifying_h2h", "mart_pit_stop_h2h", "mart_lap_pace_summary"]
)
def test_exploded_json_is_not_auto_broadcast(reports, dataset):
    assert "BroadcastExchange" not in plan(reports[dataset])


def test_schedule_is_scanned_only_when_round_labels_are_needed(reports):
    assert "raw_schedule" in scanned_tables(plan(reports.mart_race_h2h))
    assert "raw_schedule" not in scanned_tables(plan(reports.mart_season_summary))


def test_series_and_season_filters_are_pushed_down_to_every_raw_scan(spark, sample_dir):
    plan_text = plan(
        lap_pace_filtered(spark, sample_dir, Selection(series_id=101, season=2025))
    )
    pushed_filters = re.findall(r"raw_\w+\.parquet\]\nPushedFilters: (.*)", plan_text)
    assert pushed_filters
    assert all(
        "EqualTo(series_id,101)" in scan_filters
        and "EqualTo(season,2025)" in scan_filters
        for scan_filters in pushed_filters
    )


@pytest.mark.parametrize(
    ("dataset", "feeds"), [("mart_season_summary", 4), ("mart_lap_pace_summary", 3)]
)
def test_each_feed_is_exploded_once_even_when_reused(spark, sample_dir, dataset, feeds):
    result_df = Reports.over(spark, sample_dir)[dataset]
    result_df.collect()
    plan_text = plan(result_df)
    executed_node_ids = set(
        re.findall(r"Generate \((\d+)\)", plan_text.partition("== Initial Plan ==")[0])
    )
    posexplode_node_ids = re.findall(
        r"\((\d+)\) Generate.*\nInput.*\nArguments: posexplode", plan_text
    )
    assert len(executed_node_ids.intersection(posexplode_node_ids)) == feeds


@pytest.mark.parametrize("dataset", ["mart_lap_pace_summary", "race_time_gap"])
def test_laps_are_not_shuffled_as_individual_rows(spark, sample_dir, dataset):
    lap_count = Reports.over(spark, sample_dir).stg_laps.count()
    node_metrics = collect_plan_metrics(Reports.over(spark, sample_dir)[dataset])
    shuffle_row_counts = [
        metrics["shuffleRecordsWritten"]
        for name, metrics in node_metrics
        if name == "Exchange"
    ]
    assert sum(count > lap_count / 2 for count in shuffle_row_counts) == 0


@pytest.mark.parametrize("dataset", MARTS)
def test_marts_avoid_shuffled_hash_joins(reports, dataset):
    assert "ShuffledHashJoin" not in plan(reports[dataset])


def test_laps_of_one_large_race_are_distributed_across_tasks(spark, tables, models_of):
    driver_ids = [f"d{index}_x" for index in range(400)]
    tables.load("results", 1, [finished(driver_id) for driver_id in driver_ids])
    for driver_id in driver_ids:
        tables.load(
            "laps", 1, make_lap_entries(driver_id, *["1:30.000"] * 10), part=driver_id
        )
    with configured(spark, NO_COALESCING):
        assert largest_task_share(models_of(tables).mart_lap_pace) < 0.25

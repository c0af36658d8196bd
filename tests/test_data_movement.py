"""Test how much data jobs shuffle, sort and write, and that these optimizations preserve results."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from stablemate.operators import loads
from stablemate.operators.teammates import pair_teammates
from stablemate.plans.models import STAGING_MODELS, Models
from stablemate.queries import quality, reports, staging
from stablemate.sources.layout import Scope
from stablemate.sources.scratch import materialize
from stablemate.sources.tables import stream_files
from stablemate.streaming import live_tables
from tests.support.compare import rows
from tests.support.feeds import SERIES_ID, SourceTables, finished, make_lap_entries
from tests.support.plans import configured, collect_plan_metrics

ROUNDS = 6


def build_reloaded_races() -> SourceTables:
    """Build synthetic races where the second load is the latest valid one because the third is empty.

    Only one driver's laps are reloaded.
    """
    tables = SourceTables()
    for round_number in range(1, ROUNDS + 1):
        tables.load(
            "results",
            round_number,
            [finished("a_zed", points=25), finished("c_cox", position=2)],
            at=0,
        )
        tables.load(
            "results",
            round_number,
            [finished("a_zed", points=25), finished("b_ann", 2, 2, 0, "Engine")],
            at=1,
        )
        tables.load(
            "laps",
            round_number,
            make_lap_entries("a_zed", "1:40.000")
            + make_lap_entries("b_ann", "1:41.000"),
            at=0,
        )
        tables.load(
            "laps",
            round_number,
            make_lap_entries("b_ann", "1:30.000", "1:32.000"),
            at=1,
        )
        for feed in ("results", "laps"):
            tables.load(feed, round_number, [], at=2)
    return tables


def shuffles(result) -> list[int]:
    return sorted(
        metrics["shuffleRecordsWritten"]
        for name, metrics in collect_plan_metrics(result)
        if name == "Exchange"
    )


def get_node_row_counts(result, node_name: str) -> list[int]:
    """Return the output row count of each physical plan node with the given name."""
    return [
        metrics["numOutputRows"]
        for name, metrics in collect_plan_metrics(result)
        if name == node_name
    ]


@pytest.fixture(scope="module")
def races_dir(tmp_path_factory):
    return build_reloaded_races().write(tmp_path_factory.mktemp("races"))


@pytest.fixture
def watch_writes(monkeypatch):
    """Return a function that starts recording plan metrics for Parquet writes containing a given column."""

    def record_write_metrics(column, metric_fn):
        recorded_metrics = []
        original_parquet = DataFrameWriter.parquet

        def write_with_metrics(writer, *args, **kwargs):
            if column in writer._df.columns:
                recorded_metrics.append(metric_fn(writer._df))
            original_parquet(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        return recorded_metrics

    return record_write_metrics


@pytest.mark.parametrize(("bound", "payload_joins"), [(ROUNDS, 0), (ROUNDS - 1, 1)])
def test_payloads_are_shuffled_only_above_reload_threshold(
    spark, races_dir, watch_writes, monkeypatch, bound, payload_joins
):
    monkeypatch.setattr(loads, "FEW_RELOADS", bound)
    join_counts = watch_writes(
        "grid_position",
        lambda result: len(get_node_row_counts(result, "SortMergeJoin")),
    )

    staged_df = Models.over(spark, races_dir).keep("stg_results").stg_results

    assert join_counts == [payload_joins]
    assert rows(staged_df, "driver_id") == [("a_zed",)] * ROUNDS + [("b_ann",)] * ROUNDS


@pytest.mark.parametrize("model", STAGING_MODELS)
def test_counting_reloads_preserves_staged_rows(spark, unruly_dir, model):
    optimized_models = Models.over(spark, unruly_dir).counting_reloads()
    baseline_models = Models.over(spark, unruly_dir)
    assert rows(optimized_models[model]) == rows(baseline_models[model])


def test_recap_facts_parse_only_latest_laps_once(
    spark, races_dir, lake_of, watch_writes
):
    lake = lake_of(races_dir)
    lake.write("raw_laps", lake.read("raw_laps"))
    models = Models(
        lake.within(Scope(spark.range(SERIES_ID, SERIES_ID + 1).toDF("series_id")))
    )
    exploded_row_counts = watch_writes(
        "median_lap_s", lambda result: get_node_row_counts(result, "Generate")
    )

    summary_df = (
        models.keep("stg_results", "dim_races")
        .keep("mart_lap_pace_summary")
        .mart_lap_pace_summary
    )

    # Parsing the payloads yields one lap array per race, which is the input to the median.
    assert exploded_row_counts == [[ROUNDS, ROUNDS]]
    assert (
        rows(summary_df, "driver_id", "median_lap_s", "stddev_lap_s")
        == [("b_ann", 91.0, 1.414)] * ROUNDS
    )


def test_standard_and_irregular_lap_times_are_parsed_consistently(tables, models_of):
    # The malformed times are synthetic, chosen to look valid once the array is joined into a string.
    lap_times_by_driver = {
        "a_zed": {"0:00.001": 0.001, "1:29.938": 89.938, "9:99.999": 639.999},
        "b_ann": {"1:30.000,1:31.000": None, "1:32.000": 92.0},
        "c_cox": {"1:30.000,1:31.000": None, None: None},
        "d_dee": {"10:03.40": 603.04, "1:23.400": 83.4},
    }
    tables.load(
        "laps",
        1,
        [
            lap
            for driver_id, times in lap_times_by_driver.items()
            for lap in make_lap_entries(driver_id, *times)
        ],
    )

    staged_rows = rows(
        models_of(tables).stg_laps, "driver_id", "lap_number", "lap_time_s"
    )

    assert [seconds for *_, seconds in staged_rows] == [
        seconds for times in lap_times_by_driver.values() for seconds in times.values()
    ]


def test_lap_deduplication_handles_driver_id_hash_collisions(spark, tables, models_of):
    ids_df = (
        spark.range(400_000)
        .selectExpr("md5(string(id)) AS id")
        .selectExpr("id", "hash(id) AS hashed")
    )
    first_id, second_id = (
        ids_df.join(ids_df.toDF("twin", "hashed"), "hashed")
        .filter("id < twin")
        .first()[1:]
    )
    laps = [
        {"driver_id": driver_id, "lap_number": 1, "position": position}
        for position, driver_id in enumerate([first_id, second_id] * 2)
    ]
    tables.load("laps", 1, laps)

    assert rows(models_of(tables).stg_laps, "driver_id", "position") == [
        (first_id, 0),
        (second_id, 1),
    ]


def test_stddev_of_very_long_laps_does_not_overflow(tables, models_of):
    tables.load("results", 1, [finished("a_zed")])
    tables.load("laps", 1, make_lap_entries("a_zed", "99999:00.000", "99999:02.000"))

    assert rows(models_of(tables).mart_lap_pace_summary, "stddev_lap_s") == [(1.414,)]


def test_check_failures_by_series_stages_laps_without_sort_merge_join(
    spark, races_dir, watch_writes
):
    join_row_counts = watch_writes(
        "time_str", lambda result: get_node_row_counts(result, "SortMergeJoin")
    )

    assert quality.check_failures_by_series(spark, races_dir).isEmpty()
    assert join_row_counts == [[]]


def test_null_checks_do_not_materialize_superseded_laps(spark, races_dir, watch_writes):
    exploded_row_counts = watch_writes(
        "time_str", lambda result: get_node_row_counts(result, "Generate")
    )

    assert rows(quality.check_not_null(spark, races_dir), "failures") == [(0,)] * 31
    assert exploded_row_counts == [[ROUNDS]]


def test_stg_laps_selects_latest_load_without_sort_merge_join(spark, races_dir):
    laps_df = staging.stg_laps(spark, races_dir)

    assert get_node_row_counts(laps_df, "SortMergeJoin") == []
    assert rows(laps_df, "lap_time_s") == [(90.0,)] * ROUNDS + [(92.0,)] * ROUNDS


def test_pair_teammates_shuffles_once_and_uses_first_drivers_team_name(
    spark, races_dir
):
    results_df = Models.over(spark, races_dir).stg_results
    entries_df = materialize(
        results_df.withColumn("constructor_name", results_df.driver_code)
    )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = pair_teammates(entries_df, finish="finish_position")
        assert shuffles(pairs_df) == [2 * ROUNDS]
    assert (
        rows(pairs_df, "constructor_name", "driver_1_id", "driver_2_finish")
        == [("ZED", "a_zed", 2)] * ROUNDS
    )


def test_running_positions_use_only_latest_lap_loads(spark, races_dir):
    points_lost_df = reports.dnf_points_lost(spark, races_dir)

    # Across all loads, the payloads contain three lap arrays and four results per race.
    assert max(get_node_row_counts(points_lost_df, "Generate")) == 2 * ROUNDS
    assert (
        rows(points_lost_df, "driver_id", "points_lost") == [("b_ann", 25.0)] * ROUNDS
    )


def test_micro_batch_shuffles_lap_arrays_once(
    spark, tables, tmp_path, lake_of, watch_writes, monkeypatch
):
    # Bypass scope filtering to exclude it from the metrics; the batch covers the only race.
    monkeypatch.setattr(Scope, "inside", lambda scope, df: df)
    driver_ids = [f"d{index}_x" for index in range(40)]
    tables.load("results", 1, [finished(driver_ids[0])])
    tables.load(
        "laps",
        1,
        [
            lap
            for driver_id in driver_ids
            for lap in make_lap_entries(driver_id, "1:30.000")
        ],
    )
    source_dir = tables.write(tmp_path)
    lake = lake_of(source_dir)
    shuffle_row_counts = watch_writes("lap_time_s", shuffles)

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        live_tables.follow_lap_pace(
            stream_files(spark, "raw_laps", f"{source_dir}/raw_laps*"), lake
        ).awaitTermination()

    assert shuffle_row_counts[-1].count(len(driver_ids)) == 1
    assert rows(lake.read(live_tables.LAP_PACE), "driver_id", "lap_time_s") == [
        (driver_ids[0], 90.0)
    ]

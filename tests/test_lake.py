from pathlib import Path
from types import SimpleNamespace

import pytest

from stablemate.sources import files, scratch
from stablemate.sources.lake import Lake
from stablemate.sources.layout import Scope
from stablemate.sources.manifests import MANIFEST_FILES, IncompleteTableError
from tests.support.compare import rows
from tests.support.plans import counting_jobs, plan
from tests.support.stops import list_data_files, inject_write_failure, stopping_at

INITIAL_ROWS = [
    (2025, 1, "old"),
    (2026, 1, "old"),
    (2026, 2, "neighbour"),
    (2026, 9000, "far"),
]


@pytest.fixture
def notes(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "season INT, series_id BIGINT, note STRING"
    )


@pytest.fixture
def scope(notes):
    return lambda *keys: Scope(notes(*((*key, None) for key in keys)).drop("note"))


@pytest.fixture
def lake(lake_of, notes):
    lake = lake_of()
    lake.write("notes", notes(*INITIAL_ROWS))
    return lake


def test_write_overwrites_table_even_with_empty_dataframe(lake, notes):
    assert rows(lake.read("notes")) == INITIAL_ROWS
    lake.write("notes", notes())
    assert lake.read("notes").dtypes == notes().dtypes
    assert not list_data_files(lake, "notes")


def test_replace_rewrites_only_affected_partitions(lake, notes, scope):
    files_before = list_data_files(lake, "notes")

    lake.replace(
        "notes", notes((2026, 1, "new"), (2027, 1, "new")), scope((2026, 1), (2027, 1))
    )

    assert rows(lake.read("notes")) == [
        INITIAL_ROWS[0],
        (2026, 1, "new"),
        *INITIAL_ROWS[2:],
        (2027, 1, "new"),
    ]
    assert len(files_before & list_data_files(lake, "notes")) == 2
    assert set(Path(lake.root).rglob("*.parquet")) == files_before | list_data_files(
        lake, "notes"
    )


def test_replace_deletes_scoped_keys_without_new_rows(lake, notes, scope):
    lake.replace("notes", notes(), scope((2025, 1), (2026, 1)))
    assert rows(lake.read("notes")) == INITIAL_ROWS[2:]


def test_deleting_many_partitions_does_not_run_one_job_per_partition(
    spark, lake, notes, scope
):
    seasons = range(1980, 2010)
    lake.append("notes", notes(*((season, 1, "old") for season in seasons)))

    with counting_jobs(spark) as jobs:
        lake.replace("notes", notes(), scope(*((season, 1) for season in seasons)))

    assert rows(lake.read("notes")) == INITIAL_ROWS
    assert 0 < len(jobs) < 10


def test_interrupted_replace_leaves_table_unchanged_until_retried(
    spark, lake, notes, scope
):
    with stopping_at("_swap_in", "notes"):
        lake.replace("notes", notes((2026, 1, "new")), scope((2025, 1), (2026, 1)))
    reopened_lake = Lake(spark, lake.root)
    assert rows(reopened_lake.read("notes")) == INITIAL_ROWS

    reopened_lake.append("notes", notes((2027, 3, "added")))
    reopened_lake.replace("notes", notes((2026, 1, "new")), scope((2025, 1), (2026, 1)))
    assert rows(reopened_lake.read("notes")) == [
        (2026, 1, "new"),
        *INITIAL_ROWS[2:],
        (2027, 3, "added"),
    ]


def test_failed_write_preserves_existing_table_or_seed(lake_of, season_dir):
    lake = lake_of(season_dir)
    for expected_count in (4, 2):
        with pytest.raises(Exception, match="failed by the test"):
            lake.write(
                "status_mapping", inject_write_failure(lake.read("status_mapping"))
            )
        assert lake.read("status_mapping").count() == expected_count
        lake.write("status_mapping", lake.read("status_mapping").limit(2))


@pytest.mark.parametrize("length", [0, 40])
def test_truncated_manifest_falls_back_to_previous_version(lake, notes, length):
    lake.write("notes", notes((2026, 1, "new")))
    latest_manifest = Path(lake.root, "notes", MANIFEST_FILES[0])
    latest_manifest.write_bytes(latest_manifest.read_bytes()[:length])
    assert rows(lake.read("notes")) == INITIAL_ROWS


def test_read_raises_instead_of_using_seed_when_all_manifests_are_corrupt(
    lake_of, season_dir
):
    lake = lake_of(season_dir)
    lake.write("status_mapping", lake.read("status_mapping").limit(2))
    for name in MANIFEST_FILES:
        Path(lake.root, "status_mapping", name).write_text("")
    with pytest.raises(IncompleteTableError):
        lake.read("status_mapping")


def test_partially_built_table_allows_only_scoped_reads(lake, notes, scope):
    for series_id in (1, 2):
        lake.replace(
            "part",
            notes((2026, series_id, "new")),
            scope((2026, series_id)),
            starts_empty=False,
        )

    assert not lake.has("part")
    assert rows(lake.read("part", scope((2026, 1)))) == [(2026, 1, "new")]
    with pytest.raises(IncompleteTableError):
        lake.read("part")


def test_snapshot_survives_overwrite_and_run_deletes_only_its_own_generations(
    spark, lake, notes
):
    reopened_lake = Lake(spark, lake.root)
    for version in range(5):
        snapshot_df = reopened_lake.read("notes")
        rows_before = rows(reopened_lake.read("notes"))
        reopened_lake.write("notes", notes((2026, version, "new")))
        assert rows(snapshot_df) == rows_before

    assert sorted(
        path.name[-1] for path in Path(lake.root, "notes").glob("generation=*")
    ) == ["1", "5", "6"]
    assert reopened_lake.unused_folders() == [f"{lake.root}/notes/generation=1"]


def test_scoped_reads_prune_partitions_and_push_down_filters(lake, scope):
    for scoped_df in (
        lake.read("notes", scope((2026, 9000))),
        lake.read_series("notes", 9000),
    ):
        assert rows(scoped_df) == [INITIAL_ROWS[3]]
        assert [
            "season=2026/series_block=2" in path for path in scoped_df.inputFiles()
        ] == [True]
        assert (
            "(series_id,9000)"
            in plan(scoped_df).partition("PushedFilters:")[2].splitlines()[0]
        )


def test_unwritten_source_tables_fall_back_to_seed(lake_of, season_dir):
    assert lake_of().read("raw_results").count() == 0
    assert lake_of(season_dir).read("raw_results").count() == 3
    with pytest.raises(FileNotFoundError):
        lake_of(season_dir).read("mart_race_h2h")


def test_write_does_not_overwrite_unmanaged_directory(lake, notes):
    unmanaged_file = Path(lake.root, "photos", "podium.txt")
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")

    with pytest.raises(IncompleteTableError, match="not a table of this lake"):
        lake.write("photos", notes())
    assert unmanaged_file.read_text() == "keep"


def test_read_only_lake_rejects_writes(spark, lake, notes):
    with pytest.raises(PermissionError):
        Lake(spark, lake.root, read_only=True).write("notes", notes())


def test_temp_folder_is_created_in_checkpoint_directory(spark):
    temp_dir = scratch.create_temp_folder(spark)
    assert temp_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_temp_files_are_deleted_on_context_exit(spark):
    with scratch.held(spark, spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
        temp_files = materialized_df.inputFiles()
    assert not any(files.exists(spark, path) for path in temp_files)


def test_release_deletes_only_materialized_tables(spark, lake):
    source_df = lake.read("notes")
    materialized_df = scratch.materialize(source_df)
    temp_files = materialized_df.inputFiles()
    scratch.release(source_df, materialized_df, materialized_df)
    assert not any(files.exists(spark, path) for path in temp_files)
    assert rows(source_df) == INITIAL_ROWS


def test_temp_folder_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_temp_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

import json
from datetime import datetime

import pytest

from stablemate import cli
from stablemate.sources.lake import Lake
from tests.support.compare import rows
from tests.support.feeds import finished, make_schedule_entry


@pytest.fixture
def folders(tables, tmp_path):
    """Return the lake, landing and serving paths.

    The landing folder holds API responses as JSON Lines, including a failed request for round 2.
    """
    tables.answer("schedule", 0, [make_schedule_entry(1, "Northport", "2026-03-08")])
    tables.answer(
        "results", 1, [finished("a_zed", position=1), finished("b_ann", position=2)]
    )
    tables.answer("results", 2, None, status=503)
    lines = (
        json.dumps(row, default=datetime.isoformat)
        for row in tables.arrow("api_responses").to_pylist()
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "answers.json").write_text("\n".join(lines))
    return [str(tmp_path / name) for name in ("lake", "landing", "serving")]


def test_show_prints_selected_report_after_json_refresh(spark, folders, capsys):
    options = "--format json --today 2026-03-09 --writer stablemate.writers:FactSheetWriter --with-reports"

    assert cli.main(["refresh", *folders, *options.split()]) == 0
    assert (
        cli.main(
            [
                "show",
                folders[2],
                "narrative_card",
                "--series",
                "7",
                "--pairing",
                "ZED",
                "ANN",
            ]
        )
        == 0
    )

    assert "ZED ahead by 1 to 0" in capsys.readouterr().out


def test_ingest_reports_failed_races_and_exits_nonzero(spark, folders, tmp_path):
    lake_dir, landing_dir, _ = folders
    report_dir = str(tmp_path / "report")

    assert (
        cli.main(
            [
                "ingest",
                lake_dir,
                landing_dir,
                "2026",
                "1",
                "2",
                "--format",
                "json",
                "--report",
                report_dir,
            ]
        )
        == 1
    )

    assert rows(spark.read.parquet(report_dir)) == [(7, 2026, [2])]
    assert rows(Lake(spark, lake_dir).read("raw_results"), "round") == [(1,)]


def test_query_reads_lake_with_its_saved_seed_path(
    spark, folders, season_dir, tmp_path
):
    lake_dir, landing_dir, _ = folders
    report_dir = str(tmp_path / "report")

    assert (
        cli.main(
            ["merge", lake_dir, landing_dir, "--format", "json", "--seed", season_dir]
        )
        == 0
    )
    assert cli.main(["query", "mart_race_h2h", lake_dir, "--report", report_dir]) == 0

    merged_rows = rows(
        spark.read.parquet(report_dir),
        "round",
        "driver_2_finish",
        "driver_2_dnf_category",
    )
    assert merged_rows == [(1, 2, "finished"), (2, 2, "finished"), (3, 19, "crash")]

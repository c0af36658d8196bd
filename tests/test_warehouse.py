import pytest

from stablemate.jobs import warehouse
from tests.support.compare import assert_same, rows
from tests.support.feeds import qualified
from tests.support.season import build_example_season


def test_failed_checks_are_reported_without_dropping_tables(lake_of):
    tables = build_example_season()
    renamed_constructor_entry = qualified("a_zed") | {
        "Constructor": {"constructorId": "alpha", "name": "Alpha Works"}
    }
    tables.load("qualifying", 4, [renamed_constructor_entry, {"position": "2"}])
    lake = lake_of(tables)

    build_result = warehouse.build_warehouse(lake)

    assert not build_result.passed
    assert rows(build_result.failures) == [
        ("dim_constructors", "constructor_id", "unique", 7, 1),
        ("stg_qualifying", "driver_id", "not_null", 7, 1),
    ]
    assert (
        sum(check_count for (check_count,) in rows(build_result.summary, "checks"))
        == 34
    )
    assert all(map(lake.has, warehouse.STORED_MODELS))


def test_empty_lake_builds_empty_models_that_pass_checks(lake_of):
    build_result = warehouse.build_warehouse(lake_of())

    assert build_result.passed
    assert rows(build_result.summary, "model", "row_count") == [
        (name, 0) for name in sorted(warehouse.MODELS)
    ]


def test_builds_single_model_by_name(lake_of, season_dir, season):
    lake = lake_of(season_dir)

    assert_same(warehouse.build_model(lake, "mart_race_h2h"), season.mart_race_h2h)
    assert list(filter(lake.has, warehouse.STORED_MODELS)) == ["mart_race_h2h"]
    with pytest.raises(ValueError, match="no model"):
        warehouse.build_model(lake, "mart_weather")

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stablemate.plans.models import RACE_MARTS, STAGING_MODELS, SUMMARY_MARTS
from stablemate.plans.reports import Reports
from stablemate.session import build_session
from stablemate.sources.lake import Lake
from stablemate.sources.tables import ParquetFolderReader
from tests.support.feeds import SourceTables
from tests.support.season import build_example_season
from tests.support.unruly import DirtyDataGenerator

pytest.register_assert_rewrite("tests.support.compare")

LOCAL_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", LOCAL_SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return DirtyDataGenerator(seed=1).write(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def season_dir(tmp_path_factory) -> str:
    return build_example_season().write(tmp_path_factory.mktemp("season"))


@pytest.fixture(scope="session")
def season(spark, season_dir) -> Reports:
    """Return the models for the example season, computed once per test session."""
    return (
        Reports.over(spark, season_dir)
        .keep(*STAGING_MODELS)
        .keep(*RACE_MARTS)
        .keep(*SUMMARY_MARTS)
    )


@pytest.fixture
def tables() -> SourceTables:
    return SourceTables()


@pytest.fixture
def models_of(spark, tmp_path_factory) -> Callable[[SourceTables], Reports]:
    return lambda tables: Reports.over(
        spark, tables.write(tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture
def lake_of(spark, tmp_path_factory) -> Callable[..., Lake]:
    """Return a factory for lakes that are empty, or seeded from ``SourceTables`` or a folder of tables."""

    def make_lake(seed: SourceTables | str | None = None) -> Lake:
        seed_dir = (
            seed.write(tmp_path_factory.mktemp("tables"))
            if isinstance(seed, SourceTables)
            else seed
        )
        return Lake(
            spark,
            str(tmp_path_factory.mktemp("lake")),
            ParquetFolderReader(spark, seed_dir) if seed_dir else None,
        )

    return make_lake

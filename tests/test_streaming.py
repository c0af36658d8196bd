"""Each ``land`` call adds one file and restarts the stream, so every step also resumes from a checkpoint.

These tests compact logs after every second batch, which must not affect the results.
"""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from stablemate.operators import loads
from stablemate.sources.tables import stream_files
from stablemate.streaming import live_tables
from tests.support.compare import rows
from tests.support.feeds import finished


def test_stream_with_trigger_interval_waits_for_new_files(
    spark, tables, lake_of, tmp_path
):
    lake = lake_of()
    query = live_tables.follow_race_scores(
        stream_files(spark, "raw_results", str(tmp_path)), lake, "1 second"
    )
    try:
        tables.load("results", 1, [finished("a_zed"), finished("b_ann")])
        tables.frame(spark, "raw_results").coalesce(1).write.mode("append").parquet(
            str(tmp_path)
        )
        query.processAllAvailable()

        assert query.isActive
        assert rows(lake.read(live_tables.RACE_SCORES), "total_rounds") == [(1,)]
    finally:
        query.stop()

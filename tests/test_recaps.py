"""Test recap prompts and caching. All recap texts and model names are synthetic."""

import hashlib
import json
import time

import pytest
from pyspark.sql.functions import explode, lit, sequence
from stablemate.operators import recaps
from stablemate.queries import narratives as queries
from stablemate.sources.scratch import materialize
from tests.support.compare import only, rows
from tests.support.feeds import SEASON, day, finished
from tests.support.season import build_example_season

OLD_RECAP = ("<p>old</p>", "quill-1", "0" * 64, day(0))


@pytest.fixture(scope="module")
def prompts(season):
    return materialize(season.recap_prompts(SEASON))


def test_prompt_includes_full_context_and_hash_covers_full_prompt(season, prompts):
    context = only(season.recap_context(SEASON), driver_2_code="ANN")["context"]
    row = only(prompts, driver_2_code="ANN")

    assert row["prompt"].endswith(f"\n{context}")
    assert row["prompt_hash"] == hashlib.sha256(row["prompt"].encode()).hexdigest()


def test_cache_misses_only_for_new_changed_or_forced_prompts(
    season, prompts, models_of
):
    tables = build_example_season()
    tables.load(
        "results",
        1,
        [finished("b_ann", 2, 3, "15.0", "Lapped", 4), finished("a_zed", 4, 1, 25)],
        at=9,
    )
    tables.load(
        "results",
        3,
        [finished("a_zed", 1, 1, 26), finished("c_cox", 6, 19, 0, "Collision", 1)],
        at=9,
    )
    tables.load("results", 4, [finished("a_zed"), finished("d_dee")])

    cache_misses_df = recaps.find_cache_misses(
        models_of(tables).recap_prompts(SEASON), prompts
    )

    assert rows(cache_misses_df, "driver_2_code", "reason") == [
        ("COX", "changed"),
        ("DEE", "new"),
    ]
    assert (
        rows(recaps.find_cache_misses(prompts, prompts, force=True), "reason")
        == [("forced",)] * 2
    )
    assert (
        rows(
            recaps.find_cache_misses(season.recap_prompts(SEASON + 1), prompts),
            "reason",
        )
        == [("changed",)] * 2
    )


def make_logging_writer(log_path):
    def writer(request):
        with log_path.open("a") as log_file:
            log_file.write(f"{request.series_id} {time.monotonic()}\n")
        return "<p>new</p>"

    writer.model_id = "quill-2"
    return writer


def replicate_prompt(prompts_df, series_count):
    return prompts_df.limit(1).withColumn(
        "series_id", explode(sequence(lit(1).cast("long"), lit(series_count)))
    )

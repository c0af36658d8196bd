"""Season recaps: context building, prompt rendering, batch generation and output validation."""

import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string

from stablemate.functions.payloads import as_json
from stablemate.keys import (
    DRIVER_CODE_COLUMNS,
    DRIVER_ID_COLUMNS,
    PAIRING_KEY,
    SEASON_KEY,
)
from stablemate.operators.relational import aggregate, over
from stablemate.operators.reports import lap_times
from stablemate.operators.teammates import members, filter_pairs_with_codes
from stablemate.writers import RecapRequest, Writer

MAX_WORDS = 150
REQUIRED_LABELS = ("Qualifying", "Race Day", "Key Moment", "Verdict")

# Placeholders: season, season status, team, both driver codes and the context. The context comes last, on one line.
PROMPT_TEMPLATE = f"""Sum up how two motor-racing teammates measured up to each other over one season.

The season is %s and it is %s. The team is %s. Driver 1 is %s and driver 2 is %s.

Answer with an HTML fragment of at most {MAX_WORDS} words and nothing around it, not even a code fence.
Open with one sentence in <p class="lead">. Follow it with one <div class="note"> for each of these
headings, which goes first in its note inside <span class="label">: {", ".join(REQUIRED_LABELS)}.
If they contested sprints, add a note headed Sprint after the one on the races.

Stay in the third person and call both drivers by their codes. If the season is still running, present
every standing as provisional. State only what these facts support:
%s"""

# Per-round columns included in the recap context.
OUTCOME_COLUMNS = (
    "driver_1_finish",
    "driver_2_finish",
    "driver_1_points",
    "driver_2_points",
)
DNF_CATEGORY_COLUMNS = ("driver_1_dnf_category", "driver_2_dnf_category")
HISTORY_FIELDS = {
    "qualifying_h2h": (
        "round",
        "round_label",
        *DRIVER_CODE_COLUMNS,
        "faster_driver_code",
        "gap_ms",
        "both_set_time",
    ),
    "race_h2h": (
        "round",
        "round_label",
        "race_winner_code",
        *OUTCOME_COLUMNS,
        *DNF_CATEGORY_COLUMNS,
    ),
    "sprint_h2h": (
        "round",
        "round_label",
        *DRIVER_CODE_COLUMNS,
        "sprint_winner_code",
        *OUTCOME_COLUMNS,
    ),
}

# The arrays that follow the season summary in a context document, mapped to their row count columns.
CONTEXT_LISTS = {
    "qualifying_h2h": "quali_rows",
    "race_h2h": "race_rows",
    "sprint_h2h": "sprint_rows",
    "points_final": "points_rows",
    "pace_summary": "pace_rows",
}


def round_history(
    qualifying_h2h: DataFrame, race_h2h: DataFrame, sprint_h2h: DataFrame
) -> DataFrame:
    """Collect qualifying, race and sprint results into three arrays sorted by round, for each pairing that raced."""

    def collect_history(name: str, mart: DataFrame) -> DataFrame:
        return _collect_per_pairing(
            filter_pairs_with_codes(mart),
            name,
            HISTORY_FIELDS[name],
            order=("round", *DRIVER_ID_COLUMNS),
        )

    return (
        collect_history("race_h2h", race_h2h)
        .join(collect_history("qualifying_h2h", qualifying_h2h), PAIRING_KEY, "left")
        .join(collect_history("sprint_h2h", sprint_h2h), PAIRING_KEY, "left")
        .selectExpr(
            *PAIRING_KEY,
            *(f"coalesce({name}, array()) AS {name}" for name in HISTORY_FIELDS),
        )
    )


def closing_points(trajectory: DataFrame, pairings: DataFrame) -> DataFrame:
    """Return each pairing's two latest standings rows. Both can be one driver's if the other's standings end early."""

    def get_latest_two(df: DataFrame, keys: list[str]) -> DataFrame:
        row_number_expr = f"row_number() {over(keys, 'round DESC, driver_code, driver_id NULLS LAST')}"
        return df.withColumn("place", expr(row_number_expr)).filter("place <= 2")

    driver_key = [*SEASON_KEY, "driver_code"]
    candidates = get_latest_two(
        trajectory.selectExpr(*driver_key, "round", "driver_id", "cumulative_points"),
        driver_key,
    )
    latest_standings = get_latest_two(
        members(pairings).join(candidates, driver_key), PAIRING_KEY
    )
    return latest_standings.selectExpr(
        *PAIRING_KEY, "place", "round", "driver_code", "cumulative_points"
    )


def pace_averages(pace_summary: DataFrame, pairings: DataFrame) -> DataFrame:
    """Average each driver's consistency score and median lap time over their races with the pairing's team."""
    return lap_times.compute_season_averages(pace_summary, pairings).drop("avg_stddev")


def context(
    season_summary: DataFrame,
    history: DataFrame,
    points: DataFrame,
    pace: DataFrame,
    current_year: int,
) -> DataFrame:
    """Build one JSON document per season summary row. All arrays are fully sorted, so the output is deterministic."""
    points = _collect_per_pairing(
        points, "points_final", ("driver_code", "cumulative_points"), order=("place",)
    )
    pace_fields = ("driver_code", "avg_consistency", "avg_median_lap")
    pace = _collect_per_pairing(
        pace, "pace_summary", pace_fields, order=("driver_code",)
    )

    joined = season_summary.selectExpr(
        *PAIRING_KEY, "array(struct(*)) AS season_summary"
    )
    for section in (history, points, pace):
        joined = joined.join(section, PAIRING_KEY, "left")
    array_fields = ", ".join(
        f"coalesce({name}, array()) AS {name}" for name in CONTEXT_LISTS
    )
    return joined.selectExpr(
        *PAIRING_KEY,
        f"season < {current_year:d} AS season_complete",
        as_json(f"struct(season_summary, {array_fields})") + " AS context",
        *(
            f"coalesce(array_size({name}), 0) AS {count_column}"
            for name, count_column in CONTEXT_LISTS.items()
        ),
    )


def build_prompts(contexts: DataFrame) -> DataFrame:
    """Render each pairing's prompt and its SHA-256 hash, which changes exactly when the inputs or the template do."""
    status = expr("if(season_complete, 'over', 'still running')")
    prompt = format_string(
        PROMPT_TEMPLATE,
        "season",
        status,
        "constructor_id",
        *DRIVER_CODE_COLUMNS,
        "context",
    )
    rendered = contexts.withColumn("prompt", prompt)
    return rendered.selectExpr(
        *PAIRING_KEY, "season_complete", "prompt", "sha2(prompt, 256) AS prompt_hash"
    )


def add_cache_miss_reason(
    prompts: DataFrame, cache: DataFrame, force: bool = False
) -> DataFrame:
    """Add the cache miss ``reason``: ``new``, ``changed``, ``forced``, or null for a cache hit.

    ``cache`` has one row per pairing, with the ``prompt_hash`` that its recap was generated from.
    """
    reason = f"""CASE WHEN cached_hash IS NULL THEN 'new'
                      WHEN cached_hash != prompt_hash THEN 'changed'
                      WHEN {force} THEN 'forced' END"""
    hashes = cache.selectExpr(*PAIRING_KEY, "prompt_hash AS cached_hash")
    return prompts.join(hashes, PAIRING_KEY, "left").selectExpr(
        *prompts.columns, f"{reason} AS reason"
    )


def find_cache_misses(
    prompts: DataFrame, cache: DataFrame, force: bool = False
) -> DataFrame:
    """Return the pairings that need a recap generated, with the reason and the new prompt hash."""
    misses = add_cache_miss_reason(prompts, cache, force).filter("reason IS NOT NULL")
    return misses.selectExpr(*PAIRING_KEY, "reason", "prompt_hash")


def generate_recaps(
    prompts: DataFrame,
    writer: Writer,
    num_tasks: int | None = None,
    delay_s: float = 0,
    is_partitioned: bool = False,
) -> DataFrame:
    """Call ``writer`` for each prompt on the executors. Failures are recorded per row in ``error``.

    ``num_tasks`` limits concurrency. If ``delay_s`` is set, a single task makes all calls and sleeps that many seconds
    before each. The writer is called every time the result is evaluated, so materialize the result before reusing it.
    Set ``is_partitioned`` to skip the shuffle when the input is already evenly split into one partition per task.
    """
    key_columns = [*PAIRING_KEY, "prompt_hash"]
    result_columns = ("narrative_text", "model_id", "error")

    def call_writer(row: dict) -> tuple[str | None, str, str | None]:
        time.sleep(delay_s)
        try:
            text = writer(RecapRequest(**row))
            if not isinstance(text, str):
                raise TypeError(f"the writer returned {type(text).__name__}, not text")
            return text.encode(errors="replace").decode(), writer.model_id, None
        except Exception as error:
            return None, writer.model_id, ascii(error)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                call_writer(row)
                for row in batch.select(RecapRequest._fields).to_pylist()
            ]
            arrays = [
                pa.array([result[i] for result in results], pa.string())
                for i in range(len(result_columns))
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(key_columns).columns, *arrays],
                [*key_columns, *result_columns],
            )

    schema = prompts.selectExpr(
        *key_columns, *(f"string(NULL) AS {name}" for name in result_columns)
    ).schema
    requests = prompts.selectExpr(*key_columns, "prompt")
    num_tasks = (
        1
        if delay_s
        else num_tasks or prompts.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = (
        requests.coalesce(num_tasks)
        if is_partitioned
        else requests.repartition(num_tasks, "prompt_hash")
    )
    return partitioned.mapInArrow(process_batches, schema)


def check_recap_format(narratives: DataFrame) -> DataFrame:
    """Validate recaps against the prompt's rules: word count, third person, no code fence and all required headings."""
    texts = narratives.selectExpr(
        "*", "coalesce(narrative_text, '') AS html"
    ).selectExpr("*", "regexp_replace(html, '<[^>]*+>', ' ') AS visible")
    labels = ", ".join(f"'{label}'" for label in REQUIRED_LABELS)
    checks = texts.selectExpr(
        *PAIRING_KEY,
        "model_id",
        r"regexp_count(visible, r'\S+') AS words",
        "visible RLIKE '(?i)(?<![a-z0-9])your?(?![a-z0-9])' AS second_person",
        "contains(html, '```') AS has_fence",
        f"filter(array({labels}), label -> NOT contains(html, concat('>', label, '<'))) AS missing_labels",
    )
    has_valid_structure = (
        f"words BETWEEN 1 AND {MAX_WORDS} AND array_size(missing_labels) = 0"
    )
    return checks.selectExpr(
        "*",
        f"{has_valid_structure} AND NOT second_person AND NOT has_fence AS well_formed",
    )


def _collect_per_pairing(
    df: DataFrame, alias: str, fields: tuple[str, ...], order: tuple[str, ...]
) -> DataFrame:
    """Collect each pairing's rows into a sorted array. The number of rounds in a season keeps the array small."""
    item = f"struct(struct({', '.join(order)}) AS place, struct({', '.join(fields)}) AS item)"
    return aggregate(
        df, PAIRING_KEY, f"sort_array(collect_list({item})).item AS {alias}"
    )

"""Parse raw JSON payloads into flat, typed rows.

Only each race's current load is used, and entries are deduplicated by key, keeping the first. Missing
and unparseable values become null; strings are never trimmed or case-folded. ``few_reloads`` is a
performance hint: it enables the cheaper of the two strategies :func:`current_rows` uses to find current loads.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stablemate.functions.values import (
    decimal_number,
    iso_date,
    lap_millis,
    lap_seconds_list,
    stop_seconds,
    whole_number,
)
from stablemate.joins import skew_aware_join
from stablemate.keys import LAP_ARRAY_COLUMNS, RACE, SEASON_KEY, DRIVER_RACE_KEY
from stablemate.lists import take_indices, indices_where, explode_arrays
from stablemate.operators.loads import (
    ENTRY_ORDER,
    USED_SALTS,
    current_loads,
    current_rows,
    parse_entries,
    explode_entries,
    filter_to_loads,
)
from stablemate.operators.relational import aggregate, first_per_key
from stablemate.sources import schemas

DRIVER_FIELDS = {
    "driver_id": "entry.Driver.driverId",
    "driver_code": "entry.Driver.code",
    "driver_name": "concat(entry.Driver.givenName, ' ', entry.Driver.familyName)",
}
TEAM_FIELDS = {
    "constructor_id": "entry.Constructor.constructorId",
    "constructor_name": "entry.Constructor.name",
}
INGESTED_AT_FIELD = {"_ingested_at": "_ingested_at"}


def qualifying_millis(text: str) -> str:
    """Build a SQL expression that parses a qualifying time into milliseconds, as an INT."""
    return f"try_cast({lap_millis(text)} AS INT)"


def qualifying(raw: DataFrame, few_reloads: bool = False) -> DataFrame:
    """Stage one row per driver and race. ``best_time_ms`` is from the last session with a time, not the minimum."""
    fields = {
        **DRIVER_FIELDS,
        **TEAM_FIELDS,
        "position": whole_number("entry.position"),
        **{
            f"q{segment}_time_ms": qualifying_millis(f"entry.Q{segment}")
            for segment in (1, 2, 3)
        },
    }
    current_raw = current_rows(raw, RACE, few_reloads)
    entries = _parse_and_deduplicate(
        current_raw, schemas.QUALIFYING_ENTRY, fields | INGESTED_AT_FIELD, ["driver_id"]
    )
    best_time_expr = "coalesce(q3_time_ms, q2_time_ms, q1_time_ms) AS best_time_ms"
    return entries.selectExpr(*RACE, *fields, best_time_expr, "_ingested_at")


def results(raw: DataFrame, few_reloads: bool = False) -> DataFrame:
    """Stage race or sprint results, one row per driver and race. Grid position 0 is a pit lane start."""
    return stage_results_per_load(current_rows(raw, RACE, few_reloads), RACE)


def stage_results_per_load(raw: DataFrame, load: Sequence[str]) -> DataFrame:
    """Stage :func:`results` for every load, current or superseded, as identified by the ``load`` columns."""
    return deduplicate_results(parse_result_entries(raw, load), load)


def parse_result_entries(raw: DataFrame, load: Sequence[str] = RACE) -> DataFrame:
    """Parse raw results into typed entries, recording their order within the load. Supports streaming input."""
    fields = {
        **DRIVER_FIELDS,
        **TEAM_FIELDS,
        "grid_position": whole_number("entry.grid"),
        "finish_position": whole_number("entry.position"),
        "points": decimal_number("entry.points"),
        "status": "entry.status",
        "laps_completed": whole_number("entry.laps"),
    }
    return _parse_entries(raw, schemas.RESULT_ENTRY, fields | INGESTED_AT_FIELD, load)


def deduplicate_results(entries: DataFrame, load: Sequence[str] = RACE) -> DataFrame:
    """Deduplicate the output of :func:`parse_result_entries`, keeping the first entry per load and driver."""
    return _deduplicate_entries(entries, [*load, "driver_id"])


def cars(raw: DataFrame) -> DataFrame:
    """Extract the driver, team and car ``number`` (as a string) for each row of :func:`results`."""
    fields = {
        "driver_id": DRIVER_FIELDS["driver_id"],
        "constructor_id": TEAM_FIELDS["constructor_id"],
    }
    return _parse_and_deduplicate(
        current_rows(raw),
        schemas.CAR_ENTRY,
        fields | {"number": "entry.number"},
        ["driver_id"],
    )


def driver_standings(raw: DataFrame, few_reloads: bool = False) -> DataFrame:
    """Stage standings, one row per driver and race, with the official totals and the first team listed."""
    fields = {
        **DRIVER_FIELDS,
        "standings_position": whole_number("entry.position"),
        "cumulative_points": decimal_number("entry.points"),
        "wins": whole_number("entry.wins"),
        "constructor_id": "get(entry.Constructors, 0).constructorId",
    }
    return _parse_and_deduplicate(
        current_rows(raw, RACE, few_reloads),
        schemas.STANDINGS_ENTRY,
        fields | INGESTED_AT_FIELD,
        ["driver_id"],
    )


def laps(lists: DataFrame) -> DataFrame:
    """Explode :func:`lap_lists` into one row per driver and lap. Unparseable times yield a null ``lap_time_s``."""
    exploded = explode_arrays(lists, [*LAP_ARRAY_COLUMNS, "time_str"])
    return exploded.selectExpr(
        *RACE,
        "lap_number",
        "driver_id",
        "position",
        "time_str",
        "lap_time_s",
        "_ingested_at",
    )


def lap_lists(raw: DataFrame, few_reloads: bool = False) -> DataFrame:
    """Stage one row per race and driver, with an array per lap field. Laps with a null driver each get a row."""
    lists = _get_current_lap_lists(raw, few_reloads).selectExpr(
        "*", "if(driver_id IS NULL, lap_number[0], NULL) AS _lap"
    )
    return _with_seconds(
        _merge_lap_lists(
            lists, [*DRIVER_RACE_KEY, "_ingested_at", "_lap"], "time_str"
        ).drop("_lap")
    )


def stage_laps_by_driver(
    raw: DataFrame, starters: DataFrame, few_reloads: bool = False
) -> DataFrame:
    """Stage :func:`lap_lists` for ``starters``, without time strings and partitioned as in :func:`deduplicate_laps`.

    With ``few_reloads``, superseded loads are dropped at the scan, and drivers not in ``starters`` are also returned.
    """
    if few_reloads:
        return deduplicate_laps(parse_lap_entries(current_rows(raw, RACE, few_reloads)))
    return get_current_laps(parse_lap_entries(raw), starters, current_loads(raw, RACE))


def get_current_laps(
    entries: DataFrame, starters: DataFrame, loads: DataFrame
) -> DataFrame:
    """Filter :func:`parse_lap_entries` output to ``starters`` and the current ``loads``, then deduplicate it.

    Each starter is first joined to its race's current load, so the laps are shuffled only once. No valid load is
    newer than that, so ``>=`` acts as an equality without adding the timestamp to the shuffle key.
    """
    load_times = loads.withColumnRenamed("_ingested_at", "loaded_at")
    starter_laps = entries.hint("merge").join(
        skew_aware_join(
            starters.selectExpr(*DRIVER_RACE_KEY), load_times.hint("merge"), RACE
        ),
        DRIVER_RACE_KEY,
    )
    return deduplicate_laps(starter_laps.filter("_ingested_at >= loaded_at"))


def parse_lap_entries(raw: DataFrame) -> DataFrame:
    """Parse raw laps into typed arrays per input row and driver. Supports streaming input."""
    return _with_seconds(_group_entries_by_driver(raw)).drop("time_str")


def deduplicate_laps(entries: DataFrame) -> DataFrame:
    """Merge :func:`parse_lap_entries` output for current loads into deduplicated lap number, time and position arrays.

    Rows are shuffled by race and driver, so deduplication and the join to starters share one partitioning.
    Laps with a null driver, which are unbounded per race, are dropped before the shuffle.
    """
    return _merge_lap_lists(
        entries.filter(" AND ".join(f"{key} IS NOT NULL" for key in DRIVER_RACE_KEY)),
        DRIVER_RACE_KEY,
        "lap_time_s",
    )


def pit_stops(raw: DataFrame, few_reloads: bool = False) -> DataFrame:
    """Stage one row per driver and pit stop, without filtering on duration."""
    fields = {
        "driver_id": "entry.driverId",
        "stop_number": whole_number("entry.stop"),
        "lap_number": whole_number("entry.lap"),
        "duration_str": "entry.duration",
        "time_of_day": "entry.time",
        "pit_duration_s": stop_seconds("entry.duration"),
    }
    current_raw = current_rows(raw, RACE, few_reloads)
    return _parse_and_deduplicate(
        current_raw,
        schemas.PIT_STOP_ENTRY,
        fields | INGESTED_AT_FIELD,
        ["driver_id", "stop_number"],
    )


def schedule(raw: DataFrame) -> DataFrame:
    """Stage one row per scheduled race. Schedules are loaded per season, so round numbers come from the entries."""
    fields = {
        "round": whole_number("entry.round"),
        "race_name": "entry.raceName",
        "circuit_id": "entry.Circuit.circuitId",
        "circuit_name": "entry.Circuit.circuitName",
        "locality": "entry.Circuit.Location.locality",
        "country": "entry.Circuit.Location.country",
        "race_date": iso_date("entry.date"),
        "is_sprint_round": "entry.Sprint.date IS NOT NULL",
    }
    return _parse_and_deduplicate(
        current_rows(raw, SEASON_KEY),
        schemas.SCHEDULE_ENTRY,
        fields,
        ["round"],
        load=SEASON_KEY,
    )


def _get_current_lap_lists(raw: DataFrame, few_reloads: bool) -> DataFrame:
    """Return the per-driver lap arrays of the current loads.

    Payloads are parsed before the shuffle because the arrays are much smaller to shuffle and sort.
    """
    if few_reloads:
        return _group_entries_by_driver(current_rows(raw, RACE, few_reloads))
    return filter_to_loads(
        _group_entries_by_driver(raw), current_loads(raw, RACE, USED_SALTS)
    )


def _group_entries_by_driver(raw: DataFrame) -> DataFrame:
    """Group each valid row's entries into per-driver runs, preserving order. Each null-driver entry is its own run.

    Only a packed key is sorted: the driver hash in the high 32 bits and the entry index in the low 32. Runs end
    where the driver ID changes, so a hash collision only splits a driver's entries into several runs.
    """
    source_columns = (*RACE, "_ingested_at", "_source_file")
    sort_keys_expr = "transform(entries.driver_id, (id, place) -> shiftleft(bigint(hash(id)), 32) + place)"
    with_sort_keys = parse_entries(raw, schemas.LAP_ENTRY).selectExpr(
        *source_columns, "entries", f"sort_array({sort_keys_expr}) AS ranks"
    )
    # Referencing `ranks` twice keeps the sort in its own projection, where Spark can use codegen.
    sorted_laps_expr = "if(ranks IS NULL, NULL, transform(ranks, rank -> entries[int(rank & 4294967295)]))"
    sorted_laps = with_sort_keys.selectExpr(
        *source_columns, f"{sorted_laps_expr} AS laps"
    )
    run_starts_expr = indices_where(
        "laps", "(laps[at].driver_id = get(laps, at - 1).driver_id) IS NOT TRUE"
    )
    run_expr = (
        "slice(laps, at + 1, coalesce(get(borders, nth + 1), array_size(laps)) - at)"
    )
    runs = sorted_laps.selectExpr("*", f"{run_starts_expr} AS borders").selectExpr(
        *source_columns,
        f"posexplode(transform(borders, (at, nth) -> {run_expr})) AS (_place, run)",
    )
    parse_int_expr = whole_number("text")
    int_array_exprs = (
        f"transform(run.{name}, text -> {parse_int_expr}) AS {name}"
        for name in ("lap_number", "position")
    )
    return runs.selectExpr(
        *source_columns,
        "_place",
        "run[0].driver_id AS driver_id",
        *int_array_exprs,
        "run.time AS time_str",
    )


def _with_seconds(lists: DataFrame) -> DataFrame:
    return lists.selectExpr("*", f"{lap_seconds_list('time_str')} AS lap_time_s")


def _merge_lap_lists(
    lists: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Concatenate each key's arrays in entry order and deduplicate by lap number, keeping the first entry.

    Entries with a null driver must be keyed by lap. The aggregation buffers only the first, however many there are.
    """
    array_columns = ("lap_number", "position", time_column)
    chunk_struct = f"struct({', '.join((*ENTRY_ORDER, *array_columns))})"
    driver_chunks = (
        f"sort_array(collect_list({chunk_struct}) FILTER (WHERE driver_id IS NOT NULL))"
    )
    null_driver_chunks = f"array(min({chunk_struct}) FILTER (WHERE driver_id IS NULL))"
    merged = aggregate(
        lists,
        keys,
        f"if(driver_id IS NULL, {null_driver_chunks}, {driver_chunks}) AS parts",
    ).selectExpr(*keys, *(f"flatten(parts.{name}) AS {name}" for name in array_columns))
    has_duplicates = "array_size(array_distinct(lap_number)) < array_size(lap_number)"
    sorted_by_lap = "sort_array(transform(lap_number, (lap, place) -> struct(lap AS lap, place AS place)))"
    first_indices = "filter(_by_lap, (entry, at) -> at = 0 OR NOT entry.lap <=> get(_by_lap, at - 1).lap).place"
    return take_indices(
        merged.selectExpr(
            "*", f"if({has_duplicates}, {sorted_by_lap}, NULL) AS _by_lap"
        ),
        array_columns,
        first_indices,
    ).drop("_by_lap")


def _parse_and_deduplicate(
    raw: DataFrame,
    entry_schema: str,
    fields: Mapping[str, str],
    entry_key: Sequence[str],
    load: Sequence[str] = RACE,
) -> DataFrame:
    """Parse ``fields`` from every entry and keep the first entry per load and ``entry_key``."""
    return _deduplicate_entries(
        _parse_entries(raw, entry_schema, fields, load), [*load, *entry_key]
    )


def _parse_entries(
    raw: DataFrame, entry_schema: str, fields: Mapping[str, str], load: Sequence[str]
) -> DataFrame:
    field_exprs = (f"{expr} AS {name}" for name, expr in fields.items())
    return explode_entries(raw, entry_schema).selectExpr(
        *load, *ENTRY_ORDER, *field_exprs
    )


def _deduplicate_entries(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    return first_per_key(entries, key, *ENTRY_ORDER).selectExpr(
        *entries.drop(*ENTRY_ORDER).columns
    )

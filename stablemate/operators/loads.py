"""Which rows of a raw feed table count, and the entries inside them.

A *load* is a race's rows with one ``_ingested_at``; a large field has many rows. A row is *usable*
if it holds a well-formed, non-empty JSON list of objects, its *entries*. The *current* load is the
newest with a usable row, and it stands in for all earlier ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stablemate.functions.payloads import is_entry_list, parse_wrapped_json
from stablemate.joins import skew_aware_join
from stablemate.keys import RACE, FEED_RACE_KEY
from stablemate.operators.relational import aggregate, latest_per_key, union_all
from stablemate.sources.schemas import (
    FEEDS,
    IDENTIFIED_ENTRY,
    OPAQUE_ENTRY,
    raw_table_name,
)

# The order of a load's entries.
ENTRY_ORDER = ("_source_file", "_place")

# A counted row's load time, if it is usable.
USABLE_INGESTED_AT = "if(entries > 0, _ingested_at, NULL)"

# The rows of one load are spread over up to 65,536 tasks.
SALT = "hash(_ingested_at, _source_file) & 65535"
USED_SALTS = f"collect_set({SALT}) FILTER (WHERE entries > 0) AS _salts"

# Up to this many keys with several loads are broadcast, each with one load time.
FEW_RELOADS = 500_000


def union_feeds(
    read: Callable[[str], DataFrame], feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Raw feed tables as one, told apart by a ``feed`` column. ``read`` fetches a table by name."""
    return union_all(
        read(raw_table_name(feed)).selectExpr("*", f"'{feed}' AS feed")
        for feed in feeds
    )


def count_entries(raw: DataFrame) -> DataFrame:
    """Swap each payload for ``entries``, its length, which is null for a row that is not usable.

    No field is decoded, so this costs a fraction of reading the entries.
    """
    parsed = raw.selectExpr(
        "*", f"{parse_wrapped_json('raw_data', f'ARRAY<{OPAQUE_ENTRY}>')} AS _parsed"
    )
    counted = parsed.selectExpr(
        "*", f"if({is_entry_list('_parsed')}, array_size(_parsed[0]), NULL) AS entries"
    )
    return counted.drop("raw_data", "_parsed")


def usable_loads(raw: DataFrame) -> DataFrame:
    """Every load with a usable row, current or replaced, in the form that :func:`rows_of` takes."""
    return aggregate(count_entries(raw), [*RACE, "_ingested_at"], USED_SALTS).filter(
        "array_size(_salts) > 0"
    )


def current_loads(raw: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """The ``_ingested_at`` of each key's current load, beside any other measures over the key's rows."""
    loads = aggregate(
        count_entries(raw),
        keys,
        f"max({USABLE_INGESTED_AT}) AS _ingested_at",
        *measures,
    )
    return loads.filter("_ingested_at IS NOT NULL")


def has_few_reloads(raw: DataFrame, keys: Sequence[str] = RACE) -> bool:
    """Whether the keys that were loaded more than once fit in a broadcast. This runs a job, which reads no payload."""
    return _find_reloaded_keys(raw, keys).count() <= FEW_RELOADS


def current_rows(
    raw: DataFrame, keys: Sequence[str] = RACE, few_reloads: bool = False
) -> DataFrame:
    """The usable rows of each key's current load. Rows that are not usable, and so have no entries, may come along.

    If the table :func:`has_few_reloads`, no payload is shuffled, and only the reloads are parsed to judge them.
    """
    if not few_reloads:
        return filter_to_loads(raw, current_loads(raw, keys, USED_SALTS), keys)
    keyed = raw.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in (*keys, "_ingested_at"))
    )
    reloads = keyed.join(
        broadcast(_find_reloaded_keys(keyed, keys)), list(keys)
    ).filter("_ingested_at > _first_at")
    newest = current_loads(reloads, keys).withColumnRenamed(
        "_ingested_at", "_reloaded_at"
    )
    judged = keyed.join(broadcast(newest), list(keys), "left")
    return judged.filter("_reloaded_at IS NULL OR _ingested_at = _reloaded_at").drop(
        "_reloaded_at"
    )


def filter_to_loads(
    raw: DataFrame, loads: DataFrame, keys: Sequence[str] = RACE
) -> DataFrame:
    """The rows of the given loads, with the loads' other columns.

    Rows are salted by their source file, and each load lists just the salts of its usable rows. An ordinary
    race thus costs one join row, while the payloads of a huge one spread over the cluster to be parsed.
    """
    wanted = (
        loads.selectExpr("*", "explode(_salts) AS _salt").drop("_salts").hint("merge")
    )
    return (
        raw.selectExpr("*", f"{SALT} AS _salt")
        .join(wanted, [*keys, "_ingested_at", "_salt"])
        .drop("_salt")
    )


def parse_entries(raw: DataFrame, entry_type: str) -> DataFrame:
    """Swap each payload for its decoded ``entries``, which are null for a row that is not usable."""
    parsed = raw.selectExpr(
        "*", f"{parse_wrapped_json('raw_data', f'ARRAY<{entry_type}>')} AS _parsed"
    )
    listed = parsed.selectExpr(
        "*", f"if({is_entry_list('_parsed')}, _parsed[0], NULL) AS entries"
    )
    return listed.drop("raw_data", "_parsed")


def explode_entries(raw: DataFrame, entry_type: str) -> DataFrame:
    """One row per ``entry`` of each usable row, with its ``_place`` in the list."""
    parsed = raw.selectExpr(
        "*", f"{parse_wrapped_json('raw_data', f'ARRAY<{entry_type}>')} AS _parsed"
    )
    entries = f"posexplode(if({is_entry_list('_parsed')}, _parsed[0], NULL)) AS (_place, entry)"
    return parsed.selectExpr(
        *(column for column in raw.columns if column != "raw_data"), entries
    )


def latest_loads_from_entries(entries: DataFrame) -> DataFrame:
    """:func:`current_loads` from the entries of any loads. Only usable rows have entries."""
    return aggregate(entries, RACE, "max(_ingested_at) AS _ingested_at")


def newest_entries(entries: DataFrame) -> DataFrame:
    """Of entries from any loads, those of each race's current one."""
    return skew_aware_join(
        entries, latest_loads_from_entries(entries), [*RACE, "_ingested_at"]
    )


def load_sizes(feeds: DataFrame) -> DataFrame:
    """Per slot of :func:`all_feeds`, the current load's ``loaded_at`` and its number of ``entries``."""
    rows = aggregate(
        count_entries(feeds),
        [*FEED_RACE_KEY, "_ingested_at", "_source_file"],
        "max(entries) AS entries",
    )
    loads = aggregate(
        rows.filter("entries > 0"),
        [*FEED_RACE_KEY, "_ingested_at"],
        "sum(entries) AS entries",
    )
    return latest_per_key(loads, FEED_RACE_KEY, "_ingested_at").withColumnRenamed(
        "_ingested_at", "loaded_at"
    )


def load_sizes_with_drivers(feeds: DataFrame) -> DataFrame:
    """:func:`load_sizes` with the number of distinct ``drivers`` that the entries name."""
    driver_id = (
        "CASE feed WHEN 'laps' THEN entry.driver_id WHEN 'pit_stops' THEN entry.driverId "
        "WHEN 'schedule' THEN NULL ELSE entry.Driver.driverId END"
    )
    rows = current_rows(feeds, FEED_RACE_KEY).dropDuplicates(
        [*FEED_RACE_KEY, "_ingested_at", "_source_file"]
    )
    entries = explode_entries(rows, IDENTIFIED_ENTRY).withColumnRenamed(
        "_ingested_at", "loaded_at"
    )
    return aggregate(
        entries,
        [*FEED_RACE_KEY, "loaded_at"],
        "count(*) AS entries",
        f"count(DISTINCT {driver_id}) AS drivers",
    )


def _find_reloaded_keys(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A filter by comparison would add partition pruning to some uses of a feed, which then could share no stage."""
    firsts = aggregate(
        raw, keys, "nullif(min(_ingested_at), max(_ingested_at)) AS _first_at"
    )
    return firsts.filter("_first_at IS NOT NULL")

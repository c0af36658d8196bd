"""Partition layout of stored tables, and partition pruning for a set of keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from fractions import Fraction
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stablemate.joins import skew_aware_join
from stablemate.lists import explode_arrays

SERIES_PER_BLOCK = 4096
SESSIONS_PER_BLOCK = 1048576

# Partition column -> (source column, SQL expression). IDs are grouped into blocks, so partitions grow
# in number rather than size as series are added, and a single small race never gets its own folder.
PARTITION_COLUMNS = {
    "season": ("season", "season"),
    "series_block": ("series_id", f"series_id DIV {SERIES_PER_BLOCK}"),
    "session_block": ("session_key", f"session_key DIV {SESSIONS_PER_BLOCK}"),
}

# Within a partition, rows are hashed into buckets (lanes) and sorted by whichever of these columns are present.
FILE_SORT_COLUMNS = (
    "series_id",
    "constructor_id",
    "_source_file",
    "page_offset",
    "session_key",
    "driver_number",
)
LANES = 4

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32
MAX_OPEN_FILES_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Per session: the number of active writes that need this setting, and the value to restore when the last one ends.
_ACTIVE_WRITES: dict[SparkSession, tuple[int, str]] = {}
_ACTIVE_WRITES_LOCK = Lock()


def get_partition_columns(columns: Sequence[str]) -> dict[str, str]:
    """Return the partition column names and SQL expressions for a table with the given columns."""
    return {
        name: expr
        for name, (source, expr) in PARTITION_COLUMNS.items()
        if source in columns
    }


def add_block_columns(df: DataFrame) -> DataFrame:
    """Add the derived partition columns that are not already in the data."""
    columns = df.columns
    block_exprs = [
        f"{expr} AS {name}"
        for name, expr in get_partition_columns(columns).items()
        if name not in columns
    ]
    return df.selectExpr("*", *block_exprs)


def drop_block_columns(df: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`add_block_columns`."""
    return df.drop(
        *(name for name, (source, _) in PARTITION_COLUMNS.items() if name != source)
    )


def parse_partition_values(folder: str) -> dict[str, str]:
    """Parse the partition column names and values from a folder path."""
    return dict(part.split("=") for part in folder.split("/") if "=" in part)


def partition_matches_series(folder: str, series_id: int) -> bool:
    """Return whether a partition folder belongs to the series' block. Spark's ``DIV`` rounds towards zero."""
    return parse_partition_values(folder).get("series_block") == str(
        int(Fraction(series_id, SERIES_PER_BLOCK))
    )


def rebalance_and_sort(df: DataFrame) -> DataFrame:
    """Rebalance rows into well-sized files, sorted to enable data skipping by series or team.

    Rebalancing lets Spark coalesce small partitions into one task and split large ones as needed.
    Hash bucketing spreads a partition over several tasks even when it is too small to be split.
    """
    columns = df.columns
    partition_columns = list(get_partition_columns(columns))
    if not partition_columns:
        return df
    sort_columns = [column for column in FILE_SORT_COLUMNS if column in columns]
    bucketed_df = df.selectExpr(
        "*",
        f"pmod(xxhash64({', '.join(sort_columns or partition_columns)}), {LANES}) AS _lane",
    )
    rebalanced_df = bucketed_df.hint("rebalance", *partition_columns, "_lane").drop(
        "_lane"
    )
    return rebalanced_df.sortWithinPartitions(*partition_columns, *sort_columns)


def write_partitions(
    df: DataFrame,
    folder: str,
    lists: Sequence[str] = (),
    retained_df: DataFrame | None = None,
    is_laid_out: bool = False,
) -> None:
    """Write ``df`` and the table's existing rows in ``retained_df``. Both need :func:`add_block_columns` applied.

    The parallel array columns in ``lists`` are exploded only after rebalancing and sorting, so the much larger
    exploded output is neither shuffled nor sorted. For these tables and for raw payload tables, retained rows
    are copied in their existing order. If ``is_laid_out`` is true, all rows are written in their existing order.
    """
    preserve_order = is_laid_out or bool(lists) or "raw_data" in df.columns
    if preserve_order and not is_laid_out:
        df = rebalance_and_sort(df)
    if lists:
        df = explode_arrays(df, lists)
    if retained_df is not None:
        df = retained_df.unionByName(df)
    with _concurrent_file_writers(df.sparkSession) if preserve_order else nullcontext():
        writer = (df if preserve_order else rebalance_and_sort(df)).write
        writer.partitionBy(*get_partition_columns(df.columns)).parquet(
            folder, compression="zstd"
        )


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers. Spark cannot tell that exploded rows are ordered and would otherwise sort them."""
    with _ACTIVE_WRITES_LOCK:
        active_count, original_value = _ACTIVE_WRITES.get(spark) or (
            0,
            spark.conf.get(MAX_OPEN_FILES_CONFIG_KEY),
        )
        _ACTIVE_WRITES[spark] = (active_count + 1, original_value)
        spark.conf.set(
            MAX_OPEN_FILES_CONFIG_KEY, max(MAX_OPEN_FILES, int(original_value))
        )
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            active_count, original_value = _ACTIVE_WRITES.pop(spark)
            if active_count > 1:
                _ACTIVE_WRITES[spark] = (active_count - 1, original_value)
            else:
                spark.conf.set(MAX_OPEN_FILES_CONFIG_KEY, original_value)


class Scope:
    """The set of keys that a job processes: a subset of series, seasons, races, pairings or sessions.

    ``keys`` is evaluated several times, so it should be cheap to compute. It stays distributed; only one row per
    matching partition is collected to the driver, which costs less than listing that partition's files.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys
        self.columns = keys.columns
        self._numbers = [
            name for name, dtype in keys.dtypes if dtype in ("int", "bigint")
        ]

    def widened_to(self, columns: Sequence[str]) -> "Scope":
        """Return the scope at a coarser grain, such as the seasons that contain a set of races."""
        widened_scope = Scope(self.keys.selectExpr(*columns))
        widened_scope._extents = self._extents
        return widened_scope

    def applies_to(self, columns: Sequence[str]) -> bool:
        """Return whether ``columns`` includes all key columns. False for a lookup table shared by all series."""
        return set(self.columns) <= set(columns)

    def inside(self, df: DataFrame) -> DataFrame:
        return skew_aware_join(df, self.keys, self.columns, "left_semi").selectExpr(
            *df.columns
        )

    def outside(self, df: DataFrame) -> DataFrame:
        return skew_aware_join(df, self.keys, self.columns, "left_anti").selectExpr(
            *df.columns
        )

    def reaches(self, folder: str) -> bool:
        """Return whether any key maps to the given partition folder."""
        values = parse_partition_values(folder)
        return (
            tuple(values[name] for name in get_partition_columns(self.columns))
            in self._partitions
        )

    @property
    def is_empty(self) -> bool:
        return not self._extents

    @cached_property
    def bounds(self) -> str:
        """A min/max predicate on the integer key columns that matches all keys and can be pushed down to Parquet."""
        if self.is_empty:
            return "false"
        min_values = {
            name: min(row[f"least_{name}"] for row in self._extents)
            for name in self._numbers
        }
        max_values = {
            name: max(row[f"greatest_{name}"] for row in self._extents)
            for name in self._numbers
        }
        return " AND ".join(
            f"{name} >= {min_values[name]} AND {name} <= {max_values[name]}"
            for name in self._numbers
        )

    @cached_property
    def _partitions(self) -> set[tuple[str, ...]]:
        return {
            tuple(str(row[name]) for name in get_partition_columns(self.columns))
            for row in self._extents
        }

    @cached_property
    def _extents(self) -> list[Row]:
        min_exprs = (F.min(name).alias(f"least_{name}") for name in self._numbers)
        max_exprs = (F.max(name).alias(f"greatest_{name}") for name in self._numbers)
        by_partition = add_block_columns(self.keys.dropna()).groupBy(
            *get_partition_columns(self.columns)
        )
        return by_partition.agg(*min_exprs, *max_exprs).collect()

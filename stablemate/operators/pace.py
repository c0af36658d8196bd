"""Filter out safety-car laps and compute per-driver pace statistics."""

from pyspark.sql import DataFrame

from stablemate.functions.exact import rounded_ratio, to_millis, to_seconds
from stablemate.joins import skew_aware_join
from stablemate.keys import LAP_ARRAY_COLUMNS, RACE, DRIVER_RACE_KEY
from stablemate.lists import take_indices, indices_where
from stablemate.operators.dimensions import RACE_LABEL_COLUMNS, with_race_labels
from stablemate.operators.relational import aggregate

# A lap slower than this multiple of the median was not driven at racing speed.
SLOW_LAP_FACTOR = 1.5

# Consistency falls from 100 to 0 as the interquartile range grows to this percentage of the median.
ZERO_SCORE_SPREAD_PERCENT = 6

# Lap times are never collected into a single array for races with more starters than this.
LARGE_FIELD_THRESHOLD = 256

# The non-null times in a lap array, in milliseconds.
TIMES_MS = f"transform(filter(lap_time_s, seconds -> seconds IS NOT NULL), seconds -> {to_millis('seconds')})"

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
ENTRANT_COLUMNS = ["driver_code", "constructor_id", "constructor_name"]


def clean_laps(
    laps: DataFrame, starters: DataFrame, slow_lap_factor: float = SLOW_LAP_FACTOR
) -> DataFrame:
    """Filter each starter's lap arrays to timed laps no slower than ``slow_lap_factor`` times the race median.

    ``starters`` has one row per race and driver, and its other columns are added to the laps. The median is joined
    to ``starters`` rather than to the laps, so the laps keep their partitioning by race and driver from staging.
    """
    laps = laps.selectExpr(*DRIVER_RACE_KEY, *LAP_ARRAY_COLUMNS).hint("merge")
    with_median = laps.join(
        skew_aware_join(starters, _median_lap_times(laps, starters), RACE),
        DRIVER_RACE_KEY,
    )
    threshold_ms = f"{slow_lap_factor} * median_ms"
    # Without the coalesce, Spark infers a not-null filter on the arrays and recomputes their staging to apply it.
    filtered = with_median.filter(
        f"coalesce({to_millis('array_min(lap_time_s)')}, double('inf')) <= {threshold_ms}"
    )
    clean_indices = indices_where(
        "lap_time_s", f"{to_millis('lap_time_s[at]')} <= {threshold_ms}"
    )
    return take_indices(filtered, LAP_ARRAY_COLUMNS, clean_indices).drop("median_ms")


def lap_pace(laps: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Return clean lap arrays enriched with driver code, team and race labels."""
    starters = with_race_labels(
        results.selectExpr(*DRIVER_RACE_KEY, *ENTRANT_COLUMNS), races
    )
    return clean_laps(laps, starters).selectExpr(
        *RACE,
        "lap_number",
        "driver_id",
        *ENTRANT_COLUMNS,
        "lap_time_s",
        "position",
        *RACE_LABEL_COLUMNS,
    )


def lap_totals(laps: DataFrame) -> DataFrame:
    """Aggregate clean laps into a count and the total, fastest and slowest time per driver and race."""
    return aggregate(
        laps,
        [*DRIVER_RACE_KEY, "constructor_id"],
        "count(*) AS lap_count",
        to_seconds(f"sum({to_millis('lap_time_s')})") + " AS total_time_s",
        "min(lap_time_s) AS fastest_lap_s",
        "max(lap_time_s) AS slowest_lap_s",
    )


def lap_pace_summary(laps: DataFrame) -> DataFrame:
    """Summarize :func:`lap_pace` per driver and race, with millisecond precision and exact quartiles.

    The interquartile range and consistency score are derived from the rounded quartiles, so the metrics
    in a row are consistent with each other.
    """

    def quantile_expr(fraction: float) -> str:
        """Build a quantile expression that interpolates linearly between the two nearest lap times."""
        index = f"({fraction}D * (array_size(times) - 1))"
        lower = f"times[int(floor({index}))]"
        upper = f"times[int(ceil({index}))]"
        return (
            f"floor({lower} + ({upper} - {lower}) * ({index} - floor({index})) + 0.5D)"
        )

    keys = [*RACE, *RACE_LABEL_COLUMNS, "driver_id", *ENTRANT_COLUMNS]
    square = "CAST(ms AS DECIMAL(14, 0)) * CAST(ms AS DECIMAL(14, 0))"
    # Decimal arithmetic is slow, so use it only for sums that could overflow a BIGINT.
    sum_of_squares = f"""if(array_size(times) * pow(array_max(times), 2) < 9e18,
                     CAST(aggregate(times, 0L, (total, ms) -> total + ms * ms) AS DECIMAL(38, 0)),
                     aggregate(times, CAST(0 AS DECIMAL(38, 0)), (total, ms) -> total + {square}))"""
    base_stats = laps.selectExpr(*keys, f"sort_array({TIMES_MS}) AS times").selectExpr(
        *keys,
        "bigint(array_size(times)) AS lap_count",
        "aggregate(times, 0L, (total, ms) -> total + ms) AS total",
        f"{sum_of_squares} AS squares",
        "array_min(times) AS fastest",
        "array_max(times) AS slowest",
        *(
            f"{quantile_expr(fraction)} AS {name}"
            for name, fraction in QUARTILES.items()
        ),
    )
    variance = "double(lap_count * squares - CAST(total AS DECIMAL(19, 0)) * total) / (lap_count * (lap_count - 1))"
    stats_ms = base_stats.selectExpr(
        "*",
        f"{rounded_ratio('total', 'lap_count')} AS avg",
        f"if(lap_count > 1, floor(sqrt({variance}) + 0.5D), NULL) AS stddev",
    )
    spread_limit = f"{ZERO_SCORE_SPREAD_PERCENT} * median"
    score_in_tenths = rounded_ratio(
        f"1000 * greatest({spread_limit} - 100 * (p75 - p25), 0)", spread_limit
    )
    metrics = ("avg", "median", "stddev", "p25", "p75", "fastest", "slowest")
    return stats_ms.selectExpr(
        *keys,
        "lap_count",
        *(f"{to_seconds(metric)} AS {metric}_lap_s" for metric in metrics),
        f"{to_seconds('p75 - p25')} AS iqr_s",
        f"if(median > 0, {score_in_tenths} / 10D, NULL) AS consistency_score",
    )


def _median_lap_times(laps: DataFrame, starters: DataFrame) -> DataFrame:
    """Compute the exact ``median_ms`` of each race over its starters' timed laps.

    A typical race's times are sorted as one array. Races with many starters use Spark's exact median, which merges
    per-task value counts, so memory use is bounded by the number of distinct millisecond values.
    """
    # The joins imply this filter. Applying it explicitly lets all uses of ``starters`` reuse one shuffle.
    valid_starters = starters.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in DRIVER_RACE_KEY)
    )
    size_flags = aggregate(
        valid_starters, RACE, f"count(*) > {LARGE_FIELD_THRESHOLD} AS is_large"
    )
    starter_laps = laps.join(
        skew_aware_join(starters.selectExpr(*DRIVER_RACE_KEY), size_flags, RACE),
        DRIVER_RACE_KEY,
    )
    times = starter_laps.selectExpr(
        *RACE,
        f"if(is_large, NULL, {TIMES_MS}) AS listed",
        f"if(is_large, {TIMES_MS}, NULL) AS counted",
    )
    aggregated = aggregate(
        times.selectExpr(*RACE, "listed", "explode_outer(counted) AS lap_ms"),
        RACE,
        "sort_array(flatten(collect_list(listed))) AS times",
        "median(lap_ms) AS median_ms",
    )
    array_median = "(get(times, int((array_size(times) - 1) DIV 2)) + get(times, int(array_size(times) DIV 2))) / 2D"
    return aggregated.selectExpr(
        *RACE, f"coalesce(median_ms, {array_median}) AS median_ms"
    )

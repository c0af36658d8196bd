import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number

from stablemate import joins
from stablemate.operators import relational
from tests.support.compare import assert_same, rows
from tests.support.plans import NO_COALESCING, configured, largest_task_share


@pytest.mark.parametrize("bucket_bits", [0, 2, 9])
def test_median_matches_brute_force_for_odd_even_and_repeated_values(
    spark, bucket_bits
):
    rng = random.Random(3)
    groups = {size: [rng.randint(-3, 9) for _ in range(size)] for size in range(1, 40)}
    values_df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key INT, value BIGINT",
    )

    medians_df = relational.exact_median(
        values_df, ["key"], "value", "median", bucket_bits
    )

    assert dict(rows(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_add_row_number_splits_skewed_group_and_matches_window_function(spark):
    skewed_df = spark.range(4000).selectExpr(
        "if(id < 3600, 1, nullif(id % 5, 0)) AS key", "xxhash64(id) AS value"
    )
    expected_df = skewed_df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(desc("value")))
    )

    with configured(spark, NO_COALESCING):
        numbered_df = relational.add_row_number(
            skewed_df, ["key"], [desc("value")], "place"
        )
        assert_same(numbered_df, expected_df)
        assert largest_task_share(numbered_df.filter("place > 0")) < 0.6


def test_null_safe_join_matches_null_keys_and_preserves_keys_from_both_sides(spark):
    left_df = spark.createDataFrame(
        [(1, None, "both"), (2, "x", "left")], "a INT, b STRING, l STRING"
    )
    right_df = spark.createDataFrame(
        [(1, None, "both"), (None, None, "right")], "a INT, b STRING, r STRING"
    )

    joined_df = joins.join_null_safe(left_df, right_df, ["a", "b"], "full")

    assert rows(joined_df) == [
        (1, None, "both", "both"),
        (2, "x", "left", None),
        (None, None, None, "right"),
    ]


def test_skew_aware_join_distributes_hot_key_unlike_regular_join(spark):
    facts_df = spark.range(40000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 997, 0) AS race", "id"
    )
    race_counts_df = relational.aggregate(facts_df, ["race"], "count(*) AS size")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    with configured(spark, skew_join_conf):
        assert (
            largest_task_share(
                facts_df.join(race_counts_df, "race").filter("size + id > 0")
            )
            > 0.8
        )
        assert (
            largest_task_share(
                joins.skew_aware_join(facts_df, race_counts_df, ["race"]).filter(
                    "size + id > 0"
                )
            )
            < 0.2
        )
    assert_same(
        joins.skew_aware_join(facts_df, race_counts_df, ["race"]),
        facts_df.join(race_counts_df, "race"),
    )

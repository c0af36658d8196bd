"""Connected components and driver ratings over the teammate graph, across all series."""

from pyspark.sql import DataFrame

from stablemate.functions.sides import render_for_both_sides
from stablemate.joins import skew_aware_join
from stablemate.keys import DRIVER_ID_COLUMNS
from stablemate.operators.relational import aggregate
from stablemate.operators.teammates import unpivot_drivers
from stablemate.sources.scratch import materialize, release

RATING_ITERATIONS = 20
ITERATIONS_PER_CHECKPOINT = 4


def teammate_groups(results: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Assign each driver to a connected component of the teammate graph, identified by its smallest driver id."""
    edges = materialize(
        race_h2h.selectExpr("driver_2_id AS high", "driver_1_id AS low").distinct()
    )
    driver_records = (
        results.filter("driver_id IS NOT NULL")
        .selectExpr("driver_id", "driver_id AS group_id", "0 AS teammates")
        .unionByName(
            edges.selectExpr(
                "explode(array(high, low)) AS driver_id",
                "NULL AS group_id",
                "1 AS teammates",
            )
        )
        .unionByName(
            find_connected_components(edges).selectExpr(
                "high AS driver_id", "low AS group_id", "0 AS teammates"
            )
        )
    )
    drivers = materialize(
        aggregate(
            driver_records,
            ["driver_id"],
            "min(group_id) AS group_id",
            "sum(teammates) AS teammates",
        )
    )
    sizes = aggregate(drivers, ["group_id"], "count(*) AS group_size")
    return skew_aware_join(drivers, sizes, ["group_id"]).selectExpr(
        "driver_id", "group_id", "group_size", "teammates"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewire distinct edges ``high > low`` until each points directly to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Paths shrink geometrically, the edge count never grows, and neighbours
    are only aggregated to their minimum, so a high-degree node's edges are never collected in one task.
    """
    stars = edges
    while not _is_star_forest(stars):
        previous = stars
        stars = materialize(_small_star(_large_star(stars)))
        if previous is not edges:
            release(previous)
    return stars


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["high"], "min(low) AS least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it has a smaller one."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_aware_join(edges, parents, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Rewire each node and its other smaller neighbours to point to its minimum neighbour."""
    joined = skew_aware_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        aggregate(endpoints, ["node"], "any(is_leaf) AND count(*) > 1 AS unsettled")
        .filter("unsettled")
        .isEmpty()
    )


def ratings(
    qualifying_h2h: DataFrame, num_iterations: int = RATING_ITERATIONS
) -> DataFrame:
    """Fit Bradley-Terry strengths to qualifying head-to-heads, counting a tie as half a win for each driver.

    Each iteration is one simultaneous minorize-maximize update (Hunter, 2004). As regularization, every driver
    gets a win and a loss against an opponent of strength 1, which keeps strengths positive and finite. Results
    are pre-aggregated per driver pair, so the cost of an iteration does not depend on how often a pair competed.
    """
    matchups = qualifying_h2h.filter("both_set_time")
    pairs = materialize(
        aggregate(
            matchups,
            DRIVER_ID_COLUMNS,
            "count(*) AS meetings",
            "sum((1 - sign(gap_ms)) / 2) AS d1_score",
        )
    )
    pairs_by_driver = pairs.selectExpr(
        "*", "explode(array(driver_1_id, driver_2_id)) AS driver_id"
    )

    driver_ratings = checkpoint = _update_ratings(
        pairs.selectExpr("*", *render_for_both_sides(strength="1D"))
    )
    for iteration in range(1, num_iterations):
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            driver_ratings = materialize(driver_ratings)
            release(checkpoint)
            checkpoint = driver_ratings
        rated_pairs = aggregate(
            skew_aware_join(pairs_by_driver, driver_ratings, ["driver_id"]),
            pairs.columns,
            *render_for_both_sides(
                strength="max(if(driver_id = driver_{n}_id, strength, NULL))"
            ),
        )
        driver_ratings = _update_ratings(rated_pairs)
    return driver_ratings


def _update_ratings(rated_pairs: DataFrame) -> DataFrame:
    """Compute each driver's head-to-head totals and updated strength from pairs with both current strengths."""
    unpivoted = unpivot_drivers(
        rated_pairs.selectExpr("*", "meetings - d1_score AS d2_score"),
        ["meetings", "meetings / (d1_strength + d2_strength) AS exposure"],
        driver_id="driver_{n}_id",
        points="d{n}_score",
        previous="d{n}_strength",
    )
    return aggregate(
        unpivoted,
        ["driver_id"],
        "sum(meetings) AS duels",
        "sum(points) AS score",
        "(sum(points) + 1) / (2 / (max(previous) + 1) + sum(exposure)) AS strength",
    )

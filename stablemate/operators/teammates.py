"""Moving between rows of single drivers and rows of two teammates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stablemate.functions.sides import SIDES, render_for_side
from stablemate.keys import PAIRING_KEY, TEAM_RACE_KEY

DRIVER_IDENTITY_COLUMNS = {
    "id": "driver_id",
    "code": "driver_code",
    "name": "driver_name",
}


def pair_teammates(
    entries: DataFrame, same: Sequence[str] = (), **facts: str
) -> DataFrame:
    """One row per two entries of a team in a race that also agree in the ``same`` columns.

    Each fact ``name=column`` becomes ``driver_1_name`` and ``driver_2_name``. This is an equi-join on
    race and team, so a huge field is spread over its teams, and null ids leave before the shuffle.
    The team's name is driver 1's. Both sides carry it all the same, because equal sides share one shuffle.
    """
    keys = [*TEAM_RACE_KEY, *same]

    def side(number: int) -> DataFrame:
        columns = (
            f"{column} AS driver_{number}_{name}"
            for name, column in {**DRIVER_IDENTITY_COLUMNS, **facts}.items()
        )
        return entries.selectExpr(
            *keys, f"constructor_name AS _team_{number}", *columns
        )

    in_order = "driver_1_id < driver_2_id"
    pairs = side(1).join(side(2), keys).filter(in_order)
    drivers = pairs.drop(*keys, "_team_1", "_team_2").columns
    return pairs.selectExpr(
        *TEAM_RACE_KEY,
        f"if({in_order}, _team_1, _team_2) AS constructor_name",
        *drivers,
    )


def filter_pairs_with_codes(pairs: DataFrame) -> DataFrame:
    """The rows that a reader can select: those in which both drivers have a code."""
    return pairs.filter("driver_1_code IS NOT NULL AND driver_2_code IS NOT NULL")


def get_selectable_pairings(race_h2h: DataFrame) -> DataFrame:
    """The pairings that reports offer: two coded drivers who raced together for a team in a season."""
    return filter_pairs_with_codes(race_h2h).selectExpr(*PAIRING_KEY).distinct()


def members(pairings: DataFrame) -> DataFrame:
    """One row per distinct ``driver_code`` of a pairing, which turns "either code" into an equi-join."""
    return pairings.selectExpr(
        "*",
        "explode(array_distinct(array(driver_1_code, driver_2_code))) AS driver_code",
    )


def unpivot_drivers(
    pairs: DataFrame, keep: Sequence[str], **templates: str
) -> DataFrame:
    """Two rows per pair in one scan: ``keep``, then ``driver_order``, then each template for that side."""

    def fields(side: int) -> str:
        values = ", ".join(
            f"{render_for_side(template, side)} AS {name}"
            for name, template in templates.items()
        )
        return f"struct({side} AS driver_order, {values})"

    return pairs.selectExpr(*keep, f"inline(array({', '.join(map(fields, SIDES))}))")

"""Filter report datasets by a user's selection and sort them for display."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

# Sort columns for served datasets. Columns missing from a dataset are skipped.
SERVING_ORDER = (
    "option_level",
    "option_order",
    "series_id",
    "season",
    "round",
    "stop_number",
    "driver_1_stop_number",
    "lap_number",
    "constructor_id",
    "driver_1_code",
    "driver_2_code",
    "driver_1_id",
    "driver_2_id",
    "contest",
    "driver_order",
    "driver_code",
    "driver_id",
    "dnf_category",
)


@dataclass(frozen=True)
class Selection:
    """A user's report filters, all optional. ``pairing`` is ``(driver_1_code, driver_2_code)``.

    Filters are simple column predicates, which Spark pushes down to the file scan.
    """

    series_id: int | None = None
    season: int | None = None
    constructor_id: str | None = None
    pairing: tuple[str, str] | None = None
    round: int | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows matching this selection, ignoring filters on columns the dataset does not have."""
        columns = df.columns
        driver_1_code, driver_2_code = self.pairing or (None, None)
        filters = {
            "series_id": self.series_id,
            "season": self.season,
            "constructor_id": self.constructor_id,
            "driver_1_code": driver_1_code,
            "driver_2_code": driver_2_code,
            "round": self.round,
        }
        for column, value in filters.items():
            if value is not None and column in columns:
                df = df.filter(col(column) == value)
        if self.pairing and "driver_1_code" not in columns and "driver_code" in columns:
            df = df.filter(col("driver_code").isin(*self.pairing))
        return df

    def choices_offered(self, options: DataFrame) -> DataFrame:
        """Return the selector options to show, filtering each level by its parent selections only."""
        level = col("option_level")
        in_season = (level == "season") | _matches("season", self.season)
        in_team = (level != "pairing") | _matches("constructor_id", self.constructor_id)
        return options.filter(
            _matches("series_id", self.series_id) & in_season & in_team
        )


SELECT_ALL = Selection()


def sort_for_serving(df: DataFrame) -> DataFrame:
    """Sort a dataset for display: by race, then by stop or lap, then by driver."""
    columns = df.columns
    return df.orderBy(
        *(asc_nulls_last(column) for column in SERVING_ORDER if column in columns)
    )


def _matches(column: str, value: int | str | None) -> Column:
    return lit(True) if value is None else col(column) == value

"""Builders for feed entries, API responses and source tables. All people, teams and places are fictional."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stablemate.sources.schemas import ENTRY_LISTS, TABLE_SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

SERIES_ID = 7
SEASON = 2026
STATUSES = [
    ("Finished", "finished"),
    ("Engine", "mechanical"),
    ("Collision", "crash"),
    ("Withdrew", "other"),
]


def day(number: float) -> datetime:
    """Return a load or fetch timestamp ``number`` days after the start of the season."""
    return datetime(SEASON, 3, 1) + timedelta(days=number)


def driver(driver_id: str) -> dict:
    """Build a driver record whose code is the part of the id after the underscore: ``a_zed`` gives ZED."""
    name = driver_id.partition("_")[2]
    return {
        "driverId": driver_id,
        "code": name.upper() or None,
        "givenName": "Ari",
        "familyName": name.title(),
    }


def team(constructor_id: str | None) -> dict | None:
    return (
        {"constructorId": constructor_id, "name": constructor_id.title()}
        if constructor_id
        else None
    )


def qualified(driver_id: str, *times: str, constructor: str = "alpha") -> dict:
    session_times = {f"Q{part}": time for part, time in enumerate(times, start=1)}
    return {
        "position": "1",
        "Driver": driver(driver_id),
        "Constructor": team(constructor),
        **session_times,
    }


def finished(
    driver_id: str,
    grid: object = 1,
    position: object = 1,
    points: object = 0,
    status: str = "Finished",
    laps: object = 5,
    constructor: str | None = "alpha",
) -> dict:
    numeric_fields = {
        "grid": grid,
        "position": position,
        "points": points,
        "laps": laps,
    }
    string_fields = {
        name: str(value) for name, value in numeric_fields.items() if value is not None
    }
    return {
        **string_fields,
        "status": status,
        "Driver": driver(driver_id),
        "Constructor": team(constructor),
    }


def make_standings_entry(driver_id: str, points: object, *constructors: str) -> dict:
    teams = [team(constructor) for constructor in constructors]
    return {
        "position": "1",
        "points": str(points),
        "wins": "0",
        "Driver": driver(driver_id),
        "Constructors": teams,
    }


def make_lap_entries(driver_id: str, *times: str | None) -> list[dict]:
    return [
        {"lap_number": lap, "driver_id": driver_id, "position": 1, "time": time}
        for lap, time in enumerate(times, 1)
    ]


def stopped(driver_id: str, stop: int, lap: int, duration: str) -> dict:
    return {
        "driverId": driver_id,
        "stop": str(stop),
        "lap": str(lap),
        "time": "14:10:00",
        "duration": duration,
    }


def make_schedule_entry(
    number: int, locality: str, date: str, sprint: bool = False
) -> dict:
    location = {"locality": locality, "country": "Erewhon"}
    circuit = {
        "circuitId": locality.lower(),
        "circuitName": f"{locality} Ring",
        "Location": location,
    }
    race = {
        "round": str(number),
        "raceName": f"{locality} Trophy",
        "date": date,
        "Circuit": circuit,
    }
    return {**race, "Sprint": {"date": date}} if sprint else race


def make_response_body(feed: str, entries: list, total: object = None) -> str:
    """Build the JSON body of an API response containing the given entries."""
    if feed == "schedule" or not entries:
        records = entries
    elif feed == "laps":
        laps = defaultdict(list)
        for lap in entries:
            timing = {
                "driverId": lap.get("driver_id"),
                "position": str(lap.get("position")),
                "time": lap.get("time"),
            }
            laps[str(lap.get("lap_number"))].append(timing)
        records = [
            {
                "Laps": [
                    {"number": number, "Timings": timings}
                    for number, timings in laps.items()
                ]
            }
        ]
    else:
        records = [{ENTRY_LISTS[feed]: entries}]
    table_key, list_key = (
        ("StandingsTable", "StandingsLists")
        if feed == "driver_standings"
        else ("RaceTable", "Races")
    )
    return json.dumps(
        {
            "MRData": {
                "total": str(len(entries) if total is None else total),
                table_key: {list_key: records},
            }
        }
    )


class SourceTables:
    """Collects rows for the source tables and writes them to a directory as Parquet files."""

    def __init__(self):
        self.rows: dict[str, list[tuple]] = defaultdict(
            list, status_mapping=list(STATUSES)
        )

    def load(
        self,
        feed: str,
        number: int,
        entries: list | str | None,
        at: float = 0,
        part: str = "",
        series_id: int = SERIES_ID,
        season: int = SEASON,
    ) -> None:
        """Add a row to the feed's raw table. Strings are stored verbatim, so tests can pass malformed payloads."""
        payload = json.dumps(entries) if isinstance(entries, list) else entries
        self.rows[f"raw_{feed}"].append(
            (series_id, season, number, payload, day(at), f"export/{feed}/{part}")
        )

    def answer(
        self,
        feed: str,
        number: int,
        body: list | str | None,
        at: float = 1,
        offset: int = 0,
        attempt: int = 1,
        status: int | None = 200,
        total: object = None,
        series_id: int = SERIES_ID,
        season: int = SEASON,
    ) -> None:
        """Add an API response row. Strings are stored verbatim, so tests can pass malformed bodies."""
        response_body = (
            make_response_body(feed, body, total) if isinstance(body, list) else body
        )
        row = (
            series_id,
            feed,
            season,
            number,
            day(at),
            offset,
            attempt,
            status,
            response_body,
            day(at),
        )
        self.rows["api_responses"].append(row)

    def arrow(self, table_name: str) -> pa.Table:
        columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(",")]
        schema = pa.schema(
            [(name, ARROW_TYPES[sql_type]) for name, sql_type in columns]
        )
        return pa.Table.from_pylist(
            [
                dict(zip(schema.names, row, strict=True))
                for row in self.rows[table_name]
            ],
            schema,
        )

    def frame(self, spark: SparkSession, table_name: str) -> DataFrame:
        return spark.createDataFrame(self.rows[table_name], TABLE_SCHEMAS[table_name])

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for table_name in TABLE_SCHEMAS:
            pq.write_table(self.arrow(table_name), output_dir / f"{table_name}.parquet")
        return str(output_dir)

"""Generate small source tables with frequent edge cases and malformed values.

All data is synthetic, including the deliberately corrupted text. Values are sampled from small
pools, so ties, shared driver codes and duplicate keys are common.
"""

import json
import random

from stablemate.sources.schemas import FEEDS
from tests.support.feeds import SourceTables, day, make_response_body

SERIES_IDS = (3, 4, 5000, -9000)
SEASONS = (2025, 2026)
ROUNDS = (1, 2, 3, 104)

# The last two ids sort one way by code point and the other way in UTF-16.
CODES = {
    "ada": "ZED",
    "Bo": "ANN",
    "cy": "ANN",
    "di": "TIE",
    "é": "É|T",
    "": "",
    "～": "WID",
    "\U0001f3ce": "CAR",
}
TEAMS = ("alpha", "Alpha", "o'beta")
STATUSES = ("Finished",) * 4 + (
    "Engine",
    "Collision",
    "Withdrew",
    "engine",
    "Engine ",
    "Éclat",
    "Unsorted",
    "",
)
EDGE_CASE_MAPPINGS = (
    ("Unsorted", None),
    (" ENGINE", "other"),
    ('Said "no",\nleft', ""),
    ("éclat", "crash"),
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    "NC",
    " 3",
    "3\n",
    "+3",
    "1.",
    "1e2",
    "1234567890",
    "٣",
    "-1",
    "-0",
    "007",
    2,
    [],
    {"a": 1},
)
EDGE_CASE_TIMES = (
    None,
    "",
    "n/a",
    "59.123",
    "1:23.4",
    "1:02:03.456",
    "1:23",
    "0:0.0",
    "-1:23.456",
    "999999999:00.000",
)
EDGE_CASE_DURATIONS = (
    None,
    "",
    "n/a",
    "120",
    "2:00.000",
    "1:59.999",
    "1:04:21.500",
    "1:",
    ":5",
    "0",
    "-3.5",
    "0.5:0.25",
)
EDGE_CASE_DATES = (
    None,
    "",
    "to be set",
    "2026-02-30",
    "2026-3-1",
    "2026-03-01T10:00:00",
    "2024-12-30",
    "2027-01-02",
)
RECAPS = (
    None,
    "",
    "<p>a</p><b>Qualifying</b><b>Race Day</b><b>Key Moment</b><b>Verdict</b>",
    "```html\n<p>What would YOU\tdo?</p>```",
    "<p class='you'>young yours 2you</p><b>verdict</b> cut <off",
    "<p>é your_turn</p>" + "word word " * 150,
)


class DirtyDataGenerator(SourceTables):
    def __init__(self, seed: int):
        super().__init__()
        self.random = random.Random(seed)
        self.rows["status_mapping"] += EDGE_CASE_MAPPINGS
        for series_id in SERIES_IDS:
            for season in SEASONS:
                self._add_season(series_id, season)
        for table, rows in self.rows.items():
            if table != "status_mapping":
                rows += self.random.sample(rows, len(rows) // 8)
            self.random.shuffle(rows)

    def _add_season(self, series_id: int, season: int) -> None:
        for feed in FEEDS:
            for round_number in (0,) if feed == "schedule" else ROUNDS:
                self._add_loads(feed, round_number, series_id=series_id, season=season)
                self._add_deliveries(
                    feed, round_number, series_id=series_id, season=season
                )
        self.answer("weather", 1, "{}", series_id=series_id, season=season)
        for version in range(12):
            driver_codes = [
                self._mostly(self.random.choice(("ZED", "ANN")), [None], 0.02)
                for _ in range(2)
            ]
            recap = (self.random.choice(RECAPS), "quill-1", "0" * 64, day(version))
            self.rows["raw_season_narratives"].append(
                (series_id, season, self.random.choice(TEAMS), *driver_codes, *recap)
            )
        for round_number in range(1, 5):
            self._add_session(
                series_id * 10_000 + season % 100 * 10 + round_number,
                series_id,
                season,
                round_number,
            )

    def _add_loads(self, feed: str, round_number: int, **season_key: int) -> None:
        for load_day in self.random.sample(
            range(4), self.random.choice((0, 1, 1, 2, 2, 3))
        ):
            for part in self.random.sample(("a", "B", "b"), self.random.randint(1, 2)):
                entries = self._entries(feed, season_key["season"])
                json_options = self.random.choice(
                    ({}, {"ensure_ascii": False}, {"indent": 1})
                )
                payload = json.dumps(entries, **json_options)
                invalid_payloads = (
                    None,
                    "",
                    "[]",
                    "{}",
                    "null",
                    "[1]",
                    payload[:-1],
                    payload[:40],
                    f"{payload}]",
                    f"{payload} x",
                )
                irregular_payloads = (
                    f"{payload[:-1]},null]",
                    f"{payload[:-1]},[]]",
                    json.dumps(entries[0]),
                    payload.replace('"', "'"),
                )
                self.load(
                    feed,
                    round_number,
                    self._mostly(payload, invalid_payloads + irregular_payloads, 0.2),
                    load_day,
                    part,
                    **season_key,
                )

    def _add_deliveries(self, feed: str, round_number: int, **season_key: int) -> None:
        for fetch_day in self.random.sample(range(6), self.random.randint(0, 3)):
            page_count = self.random.choice((1, 1, 2, 3))
            total = self._mostly(
                page_count * 100 - self.random.choice((0, 99)),
                ("many", -5, 0, page_count * 100 + 1),
            )
            for page in range(page_count):
                offset = self._mostly(page * 100, [page * 100 + 50], 0.02)
                for attempt in range(1, self.random.choice((1, 1, 2)) + 1):
                    body = make_response_body(
                        feed,
                        self._mostly(self._entries(feed, season_key["season"]), [[]]),
                        total,
                    )
                    invalid_bodies = (
                        None,
                        "<html>Bad gateway</html>",
                        '{"notice":1}',
                        body[:-2],
                        f"{body}}}",
                        f"[{body}]",
                    )
                    status = self._mostly(200, (None, 429, 503), 0.02)
                    self.answer(
                        feed,
                        round_number,
                        self._mostly(body, invalid_bodies, 0.04),
                        fetch_day,
                        offset,
                        attempt,
                        status,
                        **season_key,
                    )

    def _entries(self, feed: str, season: int) -> list[dict]:
        if feed == "schedule":
            return [self._race(self.random.choice(ROUNDS), season) for _ in range(5)]
        entries_per_driver = {"laps": 5, "pit_stops": 2}.get(feed, 1)
        return [
            self._entry(feed, self.random.choice(list(CODES)))
            for _ in range(10 * entries_per_driver)
        ]

    def _entry(self, feed: str, driver_id: str) -> dict:
        nullable_driver_id = self._mostly(driver_id, [None], 0.04)
        if feed == "laps":
            lap = self._mostly(self.random.randint(1, 6), EDGE_CASE_NUMBERS)
            position = self._number(4)
            return {
                "lap_number": lap,
                "driver_id": nullable_driver_id,
                "position": position,
                "time": self._time(),
            }
        if feed == "pit_stops":
            duration = self._mostly(
                f"22.{self.random.randrange(0, 30, 5):03}", EDGE_CASE_DURATIONS, 0.25
            )
            return {
                "driverId": nullable_driver_id,
                "stop": self._number(1),
                "lap": self._number(5),
                "duration": duration,
            }

        code = self._mostly(CODES[driver_id], (None, "ZED"))
        given_name = self._mostly('A "Ace"', (None, "Zoë"))
        driver = {
            "driverId": nullable_driver_id,
            "code": code,
            "givenName": given_name,
            "familyName": "車",
        }
        entry = {
            "Driver": self._mostly(driver, ("?", []), 0.02),
            "position": self._number(3),
            "points": self._mostly(
                self.random.choice(("0", "0.1", "0.2", "0.3", "12.5")),
                EDGE_CASE_NUMBERS,
            ),
        }
        if feed == "driver_standings":
            teams = [self._team(driver_id) for _ in range(self.random.randint(0, 2))]
            return {
                **entry,
                "wins": self._number(2),
                "Constructors": self._mostly(teams, [None]),
            }
        entry["Constructor"] = self._mostly(self._team(driver_id), (None, {}), 0.05)
        if feed == "qualifying":
            return {
                **entry,
                **{
                    f"Q{segment + 1}": self._time()
                    for segment in range(self.random.randint(0, 3))
                },
            }
        status = self._mostly(self.random.choice(STATUSES), [None])
        return {
            **entry,
            "grid": self._number(5),
            "laps": self._number(2),
            "status": status,
            "Status": "Engine",
        }

    def _team(self, driver_id: str) -> dict:
        default_team = TEAMS[list(CODES).index(driver_id) // 3]
        return {
            "constructorId": self._mostly(default_team, TEAMS),
            "name": self._mostly("Works", (None, "Works ", "Équipe")),
        }

    def _race(self, round_number: int, season: int) -> dict:
        location = self._mostly(
            {"locality": self.random.choice(("Northport", "")), "country": "Erewhon"},
            (None, {}),
        )
        return {
            "round": self._mostly(str(round_number), EDGE_CASE_NUMBERS),
            "raceName": "Trophy",
            "date": self._mostly(self._date(season), EDGE_CASE_DATES, 0.2),
            "Circuit": self._mostly(
                {"circuitId": "ring", "circuitName": "Ring", "Location": location},
                [None],
            ),
            "Sprint": self.random.choice(
                (
                    None,
                    {},
                    {"date": None},
                    {"date": "soon"},
                    {"date": f"{season}-03-07"},
                )
            ),
        }

    def _add_session(
        self, session_key: int, series_id: int, season: int, round_number: int
    ) -> None:
        session_name = self._mostly("Race", ("RACE", "Sprint", None), 0.2)
        circuit = self._mostly("ring", (None, "Ring"))
        start_time = self._mostly(f"{self._date(season)}T14:00:00+00:00", (None, ""))
        if self.random.random() < 0.9:
            self.rows["raw_sessions"].append(
                (session_key, series_id, season, session_name, start_time, circuit)
            )
        record_counts = (
            {"lap": 8, "stint": 2, "pit": 1, "Lap": 1} if round_number == 1 else {}
        )
        record_keys = [
            (record_type, car, index)
            for record_type, count in record_counts.items()
            for car in (1, 2)
            for index in range(count)
        ]
        for record_type, car, index in record_keys:
            for version in range(self.random.randint(1, 2)):
                record_json = json.dumps(self._record(record_type))
                payload = self._mostly(
                    record_json,
                    (None, record_json[:-1], f"{record_json}}}", f"[{record_json}]"),
                )
                self.rows["raw_session_records"].append(
                    (session_key, record_type, car, index, payload, day(version))
                )

    def _record(self, record_type: str) -> dict:
        if record_type == "stint":
            lap_start, lap_end = (
                self._mostly(self.random.randint(*bounds), [None])
                for bounds in ((0, 3), (2, 8))
            )
            return {
                "compound": self._mostly("SOFT", [None]),
                "lap_start": lap_start,
                "lap_end": lap_end,
            }
        time_of_day = self.random.choice(
            ("14:04:59.999+00:00", "14:05:00Z", "19:49:59.5+05:45", "09:12:00-05:00")
        )
        lap_seconds = self.random.choice((90.1, 90.2, 90.2, 90.3))
        return {
            "date_start": self._mostly(
                f"2026-03-08T{time_of_day}", (None, "soon", "2026-13-01T10:00:00Z")
            ),
            "is_pit_out_lap": self._mostly(False, (True, None)),
            "lap_duration": self._mostly(
                lap_seconds, (None, "n/a", 135.3, 135.301, 400), 0.3
            ),
        }

    def _date(self, season: int) -> str:
        return f"{season}-{self.random.choice(('03-08', '03-09', '06-16', '09-16', '09-17'))}"

    def _time(self) -> str | None:
        valid_time = self.random.choice(
            ("1:20.000", "1:20.000", "1:20.001", "1:21.502", "2:00.000", "2:00.001")
        )
        return self._mostly(valid_time, EDGE_CASE_TIMES, 0.15)

    def _number(self, max_value: int) -> object:
        return self._mostly(str(self.random.randint(0, max_value)), EDGE_CASE_NUMBERS)

    def _mostly(
        self, default: object, edge_cases: tuple | list, edge_case_rate: float = 0.1
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

"""Small synthetic versions of every dataset, covering edge cases.

Some JSON bodies and date strings are intentionally malformed.
"""

import datetime as dt
import random

from tests.build import (
    NAN,
    ad_row,
    body,
    correction_row,
    day,
    location,
    response_row,
    daily_series,
    utc,
    weather_row,
)

_MAX_COST = "9999999999999999.99"
_TWO_DAYS = daily_series("2024-09-01", [19.5, 25.0])


def _build_long_history() -> tuple[list[tuple], list[tuple]]:
    """Build enough daily history for one location and its campaign to fit the models."""
    rng = random.Random(1)
    weather_rows, ad_rows = [], []
    for date in (day("2024-01-01") + dt.timedelta(n) for n in range(230) if n % 17):
        temp_max = round(rng.uniform(10, 30), 1)
        wind_speed = round(rng.uniform(0, 9), 1)
        apparent_temp = rng.choice(
            [round(temp_max - wind_speed / 2, 1)] * 8 + [None, NAN]
        )
        weather_rows.append(
            weather_row(
                5,
                date,
                rng.choice([0, 1, 2, 61]),
                temp_max,
                wind_speed,
                felt=apparent_temp,
            )
        )
        cost = rng.choice(
            ["10.01", "10.02", "10.03", "10.04", "30.07", "30.08", "99.00", None]
        )
        ad_rows.append(
            ad_row(str(date), 5, "MOBILE", rng.randrange(9), cost, f"{date} 23:59:59")
        )
    return weather_rows, ad_rows


_HISTORY_DAYS, _HISTORY_ADS = _build_long_history()

LOCATIONS = [
    location(1, zone="Europe/Moscow"),
    location(2, 59.91, 30.31, " padded "),
    location(3, None, 10.0),
    location(4, NAN, 10.0),
    location(5, 90.0, -180.0),
    location(6, 90.5, 0.0),
    (7, None, -16.5, 180.0, "Pacific/Fiji"),
    *(location(location_id) for location_id in range(8, 14)),
]

WEATHER_REQUESTS = [
    (1, 1, utc("2024-08-31 23:59:59"), 2),
    (1, 1, utc("2024-08-31 23:59:59"), 2),
    (2, 1, utc("2024-09-03 09:00:00"), None),
    (3, 1, utc("2024-09-03 08:59:59.999999"), 120),
    (4, 1, utc("2024-09-04 00:00:00.000001"), 1),
    (5, 2, utc("2024-09-02 23:59:58.5"), 2),
    (6, 3, utc("2024-09-04"), 2),
    (10, 4, utc("2024-09-05"), 2),
    (11, 99, utc("2024-09-05"), 2),
    (40, 1, utc("2024-09-03 10:00:00"), 2),
    (41, 1, utc("2024-09-03 10:00:01"), 2),
    (42, 1, utc("2024-09-03 10:30:00"), 3),
    (43, 1, utc("2024-09-03 11:00:00"), 2),
    (44, 1, utc("2024-09-03 11:00:01"), 2),
    (50, 5, utc("2024-04-30"), None),
    (51, 6, utc("2024-04-30"), 2),
]

WEATHER_RESPONSES = [
    response_row(
        1, 1, "2024-09-01 00:10", daily_series("2024-08-31", [20.0, 19.5, NAN])
    ),
    response_row(
        1, 1, "2024-09-01 00:10", daily_series("2024-08-31", [20.0, 19.5, NAN])
    ),
    response_row(2, 1, "2024-09-03 10:00", daily_series("2024-09-01", [21.0, None])),
    response_row(3, 1, "2024-09-03 10:00", _TWO_DAYS, elevation=NAN),
    response_row(4, 1, "2024-09-04", None, elevation=None),
    response_row(
        5, 2, "2024-09-03", daily_series("1969-12-31", [1.0, 2.0], -21_600), -21_600
    ),
    response_row(6, 2, "2024-09-04", daily_series("2024-09-01", [])),
    response_row(
        7,
        3,
        "2024-09-04",
        daily_series("2024-02-28", [1.0, 2.0, 3.0], 20_700),
        20_700,
        NAN,
    ),
    response_row(
        8, 6, "2024-09-04", _TWO_DAYS | {"time_end": _TWO_DAYS["time_start"] + 86_401}
    ),
    response_row(9, 7, "2024-09-04", daily_series("2024-09-01", [], time_end=0)),
    response_row(10, 4, "2024-09-05", _TWO_DAYS, offset=None),
    response_row(11, 4, "2024-09-05", _TWO_DAYS | {"time_start": None}),
    response_row(12, 4, "2024-09-05", _TWO_DAYS | {"interval_seconds": 0}),
    response_row(
        13, 4, "2024-09-05", daily_series("2024-09-01", [], interval_seconds=-5)
    ),
    response_row(14, 4, "2024-09-05", _TWO_DAYS | {"interval_seconds": 100_000}),
    response_row(15, 4, "2024-09-05", _TWO_DAYS | {"variables": None}),
    response_row(
        16, 4, "2024-09-05", _TWO_DAYS | {"variables": _TWO_DAYS["variables"][:5]}
    ),
    response_row(
        17,
        4,
        "2024-09-05",
        _TWO_DAYS | {"variables": _TWO_DAYS["variables"][:5] + [None]},
    ),
    response_row(
        18,
        4,
        "2024-09-05",
        _TWO_DAYS | {"variables": _TWO_DAYS["variables"][:5] + [[1.0]]},
    ),
    response_row(
        18,
        4,
        "2024-09-05",
        _TWO_DAYS | {"variables": _TWO_DAYS["variables"][:5] + [[1.0]]},
    ),
    response_row(
        19, 4, "2024-09-05", _TWO_DAYS | {"time_start": -(2**63), "time_end": 2**63 - 1}
    ),
    response_row(20, 4, "2024-10-05", _TWO_DAYS | {"time_end": 0}),
    response_row(21, 8, "2024-09-05", _TWO_DAYS | {"variables": [[NAN, None]] * 6}),
]

SERVICE_REPLIES = [
    (1, 1, 500, "try later"),
    (
        1,
        2,
        200,
        body(daily_series("2024-08-30", [25.0, 20.0, 25.0, None, 27.5]), location_id=2),
    ),
    (
        1,
        2,
        200,
        body(daily_series("2024-08-30", [25.0, 20.0, 25.0, None, 27.5]), location_id=2),
    ),
    (1, 3, 200, body(_TWO_DAYS)),
    (
        2,
        6,
        200,
        body(daily_series("2024-09-01", [None, 21], -18_000), -18_000, extra=[1, {}]),
    ),
    (3, 6, 502, "<html>\n</html>"),
    (3, 7, 200, body(_TWO_DAYS)),
    (4, 0, 200, body(_TWO_DAYS)),
    (4, 5, 500, None),
    (5, 1, None, None),
    (5, 2, 200, "\n " + body(daily_series("2024-09-01", []), timezone="Зона") + "\n"),
    (6, 1, 200, body(_TWO_DAYS)[:-1]),
    (6, 2, 200, body(_TWO_DAYS)),
    (7, 1, 200, None),
    (8, 1, 200, body(_TWO_DAYS, timezone=3)),
    (9, 1, 200, body(_TWO_DAYS) + " and more"),
    (10, 1, 200, body(daily_series("2024-09-01", [1.0, "2.0"]))),
    (11, 1, 200, body(None)),
    (12, 1, 200, body(_TWO_DAYS | {"interval_seconds": 3600})),
    (99, 1, 200, ""),
    (99, 2, 200, "{}"),
    (99, 3, 200, "[{}]"),
]

WEATHER_FRAMES = [
    (row_id, location_id, date_str, weather_code, 20.0 + row_id, NAN, None, 1.0, 2.0)
    for row_id, location_id, date_str, weather_code in [
        (3, 1, "2024-03-06 21:00:00+00:00", 0.0),
        (2, 1, " 2024-03-07T00:00:00+03:00  ", NAN),
        (4, 1, "2024-03-07T20:59:59Z", 1.0),
        (5, 1, "2024-03-06T20:59:59Z", None),
        (6, 2, "2023-12-31T03:00:00-18:00", 99.0),
        (7, 2, "2012-06-30T20:00:00Z", 3.0),
        (1, None, "2024-03-06T21:00:00Z", 0.0),
        (8, 1, "2023-02-29 21:00:00+00:00", 0.0),
        (9, 1, "2024-03-06 24:00:00Z", 0.0),
        (10, 1, "2024-03-06 21:00:00+18:01", 0.0),
        (11, 1, "2024-03-06 21:00:00", 0.0),
        (12, 1, "2024-03-06T21:00:00Z\n", 0.0),
        (13, 1, "", 0.0),
        (14, 1, None, 0.0),
    ]
]

DAILY_WEATHER = [
    weather_row(1, "2024-08-30", 0, 25.0, 3.0),
    weather_row(1, "2024-08-31", 1, 20.0, 4.0),
    weather_row(1, "2024-08-31", 1, 20.0, 4.0),
    (1, day("2024-09-01"), 0, 19.5, 1.5, 1.5, 1.5, 1.5),
    weather_row(1, "2024-09-02", 3, 25.0, 12.0),
    *[weather_row(1, "2024-09-03", 0, 27.5, 9.0)] * 4,
    weather_row(1, "2024-09-04", 61, 25.0, 12.0),
    weather_row(1, "2024-09-05", 95, -1.5, 15.5),
    weather_row(1, "2024-09-06", None, NAN, None, NAN),
    weather_row(2, "2022-08-31", 2, 21.0, -1.0),
    weather_row(2, "2022-12-27", 0, 22.0, NAN),
    weather_row(2, "2022-12-28", 0, None, 1.0),
    weather_row(2, "2022-12-31", 3, 20.0, 1.0),
    weather_row(2, "2023-01-01", 2, 20.0, 1.0),
    weather_row(2, "2023-02-28", 1, 0.0, 1.0),
    weather_row(2, "2024-06-29", 1, 0.0, 1.0),
    weather_row(2, "2024-06-30", 0, -0.0, 1.0),
    weather_row(2, "2024-09-03", 0, 35.0, 1.0),
    weather_row(3, "2024-09-03", 0, 35.0, 1.0),
    weather_row(4, "2023-05-05", None, None, None, None, None),
    (8, day("2024-09-01"), None, NAN, None, NAN, None, NAN),
    weather_row(99, "2024-09-03", 1, 35.0, 40.0),
    *_HISTORY_DAYS,
]

CAMPAIGNS = [
    (1, " Весна ", 1),
    (2, None, None),
    (4, "unused", 1),
    (5, "steady", 5),
    (6, "far", 77),
]

AD_STATS = [
    ad_row("2023-01-15", 3, "TABLET", 1, "5.00"),
    ad_row("2022-12-31", 3, "TABLET", 0, "0.00"),
    ad_row("2022-10-01", 3, "", -2, "-1.00"),
    ad_row("2022-01-10", 1, "DESKTOP", 10, "1.10"),
    ad_row("2022-01-10", 1, "mobile ", 5, "2.20"),
    ad_row("2022-01-31", 2, "MOBILE", 15, "3.30"),
    ad_row("2022-01-31", 3, "планшет", 6, "2.00"),
    ad_row("2022-01-31", 3, "DES\N{KELVIN SIGN}TOP", 1, None),
    ad_row("2022-02-01", 1, "DESKTOP", 9, "90.00", "2022-02-02 23:59:59"),
    ad_row("2022-02-01", 1, "DESKTOP", 9, "90.00", "2022-02-02 23:59:59"),
    ad_row("2022-02-01", 1, None, None, "1.00", "2022-02-03"),
    ad_row("2022-02-28", 2, "MOBILE", None, None),
    ad_row("2022-02-28", 6, "MOBILE", None, None, "2024-08-15"),
    ad_row("2022-03-01", 1, "MOBILE", 2**60, _MAX_COST),
    *[ad_row("2022-03-01", 2, "MOBILE", 1, _MAX_COST)] * 12,
    ad_row("2022-04-01", 1, "MOBILE", 1, "80.00"),
    ad_row("2022-04-01", 2, "MOBILE", 99, "20.00"),
    ad_row("2024-08-31", 1, "MOBILE", None, "4.00", "2024-08-14 23:59:59.999999"),
    ad_row("2024-08-31", 1, "TABLET", 4, None, "2024-09-01"),
    ad_row("2024-09-06", 1, "MOBILE", 4, "4.00", "2024-09-07"),
    ad_row(None, 1, "MOBILE", 3, "3.00"),
    ad_row(None, None, None, 3, "3.00", "2024-09-01"),
    ad_row("2022-01-10", None, "MOBILE", 15, "0.01"),
    *_HISTORY_ADS,
]

AD_CORRECTIONS = [
    correction_row(9, "2024-09-02", "2022-01-10", 1, "DESKTOP", 1, "1.00"),
    correction_row(2, "2024-09-03", "2022-01-10", 1, "DESKTOP", 2, "2.00"),
    correction_row(3, "2024-09-03", "2022-01-10", 1, "DESKTOP", None, None),
    correction_row(3, "2024-09-03", "2022-01-10", 1, "DESKTOP", None, None),
    correction_row(4, "2024-09-02", "2022-02-01", 1, None, 8, "8.00"),
    correction_row(5, "2024-09-04", "2022-02-01", 1, None, None, None, withdrawn=True),
    correction_row(
        6, "2024-09-02", "2021-05-05", 42, "MOBILE", None, None, withdrawn=True
    ),
    correction_row(7, "2024-09-03", "2021-05-05", 42, "MOBILE", 7, "7.00"),
    correction_row(
        8, "2024-09-03", "2022-01-10", 1, "MOBILE", 1, "1.00", withdrawn=True
    ),
]

DATASETS = {
    "locations": LOCATIONS,
    "weather_requests": WEATHER_REQUESTS,
    "weather_responses": WEATHER_RESPONSES,
    "service_replies": SERVICE_REPLIES,
    "weather_frames": WEATHER_FRAMES,
    "daily_weather": DAILY_WEATHER,
    "campaigns": CAMPAIGNS,
    "ad_stats": AD_STATS,
    "ad_corrections": AD_CORRECTIONS,
}

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions import dates
from daybook.functions.measures import DayRules
from tests.build import NAN, day, make_df, utc, weather_row
from tests.compare import collect_rows


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        value
        for (value,) in collect_rows(make_df(spark, schema, rows).select(expression))
    ]


def test_subtract_months_clamps_to_end_of_shorter_month(spark):
    cases = {
        "2024-04-30": "2024-02-29",
        "2023-02-28": "2022-12-28",
        "2024-08-31": "2024-06-30",
    }
    start_date = dates.iso_date(dates.subtract_months(F.col("d"), 2))
    assert evaluate(spark, "d date", map(day, cases), start_date) == list(
        cases.values()
    )


def test_format_date_label_uses_unpadded_day_and_genitive_month(spark):
    inputs = [day("2024-09-03"), day("2023-01-31"), day("2023-12-01"), None]
    assert evaluate(spark, "d date", inputs, dates.format_date_label("d")) == [
        "3 сентября 2024",
        "31 января 2023",
        "1 декабря 2023",
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_timestamp_to_date_conversion_ignores_session_timezone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        utc("1969-12-31 23:59:59.5"),
        utc("2024-03-06 20:59:59"),
        utc("2024-03-06 21:00"),
    ]
    utc_dates = evaluate(spark, "t timestamp", timestamps, dates.utc_date("t"))
    moscow_dates = evaluate(
        spark, "t timestamp", timestamps, dates.local_date("t", "Europe/Moscow")
    )
    assert utc_dates == [day("1969-12-31"), day("2024-03-06"), day("2024-03-06")]
    assert moscow_dates == [day("1970-01-01"), day("2024-03-06"), day("2024-03-07")]


def test_parse_timestamp_accepts_equivalent_formats(spark):
    inputs = [
        "2024-03-06 21:00:00+00:00",
        " 2024-03-06T21:00:00Z ",
        "2024-03-07T15:00:00+18:00",
    ]
    timestamps = evaluate(spark, "s string", inputs, dates.parse_timestamp("s"))
    assert timestamps == [utc("2024-03-06 21")] * 3


def test_parse_timestamp_returns_null_unless_strictly_valid(spark):
    inputs = [
        "2024-03-06",
        "2024-03-06 21:00:00",
        "2024-3-6 21:00:00Z",
        "2024-03-06 21:00:60Z",
        "2024-03-06 21:00:00.5Z",
        "2024-03-06 21:00:00+0300",
        "2024-03-06 21:00:00 +03:00",
        "2024-04-31 21:00:00Z",
        "\t2024-03-06 21:00:00Z",
        None,
    ]
    assert evaluate(spark, "s string", inputs, dates.parse_timestamp("s")) == [
        None
    ] * len(inputs)


def test_epoch_sequence_excludes_end_and_matches_step_count(spark):
    ranges = [(0, 30, 10), (0, 31, 10), (-15, 1, 7), (5, 6, 10), (5, 5, 10), (9, 5, 10)]
    cols = F.col("a"), F.col("b"), F.col("step")
    schema = "a bigint, b bigint, step int"
    assert evaluate(spark, schema, ranges, dates.epoch_sequence(*cols)) == [
        list(range(*r)) for r in ranges
    ]
    assert evaluate(spark, schema, ranges, dates.step_count(*cols)) == [
        len(range(*r)) for r in ranges
    ]


def test_in_trailing_months_includes_both_bounds(spark):
    inputs = map(day, ["2024-06-29", "2024-06-30", "2024-08-31", "2024-09-01"])
    in_window = dates.in_trailing_months(F.col("d"), dt.date(2024, 8, 31), 2)
    assert evaluate(spark, "d date", inputs, in_window) == [False, True, True, False]


def test_day_rules_use_inclusive_warm_threshold_and_treat_nan_as_null(spark):
    rows = [
        weather_row(1, "2024-01-01", *case)
        for case in [(1, 20.0), (2, 19.9), (None, NAN)]
    ]
    lenient_rules = DayRules(sunny_codes=(0, 1, 2), warm_from=15)
    for rules, expected in [
        (DayRules(), [True, False, None]),
        (lenient_rules, [True, True, None]),
    ]:
        assert evaluate(spark, "daily_weather", rows, rules.sunny) == expected
        assert evaluate(spark, "daily_weather", rows, rules.warm) == expected

"""Test parsing JSON response bodies into typed daily weather rows."""

from daybook.sources.replies import parse_replies
from daybook.sources.responses import decode_days
from tests.build import day, make_df
from tests.compare import collect_rows

# Synthetic response bodies; those in the second list are intentionally malformed.
VALID_BODIES = [
    "{}",
    ' {\n"latitude" : 60 , "timezone":null, "unknown":[{"daily":"x"}]}\n',
    '{"timezone":"3","elevation":1e2,"daily":{"variables":[[1,null],null,[]]}}',
    '{"_malformed":"a field like any other"}',
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "5",
    "[]",
    "[{}]",
    "{",
    "{}{}",
    "{},{}",
    "{}]",
    "{} and more",
    "{'latitude':1}",
    '{"latitude":1,}',
    '{"latitude":NaN}',
    '{"latitude":"NaN"}',
    '{"latitude":"1.5"}',
    '{"latitude":true}',
    '{"location_id":"one"}',
    '{"timezone":3}',
    '{"timezone_abbreviation":{}}',
    '{"utc_offset_seconds":1.5}',
    '{"utc_offset_seconds":3000000000}',
    '{"daily":[]}',
    '{"daily":""}',
    '{"daily":{"variables":[1]}}',
    '{"daily":{"variables":[[1,"2"]]},"latitude":1}',
    '{"unknown":[1,}',
]


def test_parse_replies_accepts_only_single_json_object_matching_schema(spark):
    responses_df = make_df(
        spark, "body string", [(body,) for body in VALID_BODIES + MALFORMED_BODIES]
    )
    actual = collect_rows(parse_replies(responses_df))
    assert [row[:2] for row in actual] == [
        (body, body in VALID_BODIES) for body in VALID_BODIES + MALFORMED_BODIES
    ]
    assert all(
        set(fields) == {None} for _, is_parsed, *fields in actual if not is_parsed
    )


def test_parse_replies_preserves_null_elements_and_arrays(spark):
    parsed_df = parse_replies(
        make_df(spark, "body string", [(VALID_BODIES[1],), (VALID_BODIES[2],)])
    )
    assert collect_rows(
        parsed_df.select("timezone", "latitude", "elevation", "daily.variables")
    ) == [
        (None, 60.0, None, None),
        ("3", None, 100.0, [[1.0, None], None, []]),
    ]


def test_decode_days_applies_utc_offset_for_local_dates(spark):
    body = """{"location_id": 7, "utc_offset_seconds": 10800, "daily": {
        "time_start": 1725138000, "time_end": 1725397200, "interval_seconds": 86400,
        "variables": [[2, 3, 0], [19.5, 25.0, 27.5], [11.5, 14.0, 16.0],
                      [18.0, 24.0, 28.0], [10.0, 13.0, 16.5], [12.0, 5.0, 9.0]]}}"""
    responses_df = make_df(spark, "location_id bigint, body string", [(0, body)])
    assert collect_rows(decode_days(parse_replies(responses_df))) == [
        (0, day("2024-09-01"), 2, 19.5, 11.5, 18.0, 10.0, 12.0),
        (0, day("2024-09-02"), 3, 25.0, 14.0, 24.0, 13.0, 5.0),
        (0, day("2024-09-03"), 0, 27.5, 16.0, 28.0, 16.5, 9.0),
    ]

"""DuckDB reference queries that the tests use to verify the weather query results.

They run on a single machine and favour obvious correctness over performance.
"""

from daybook.functions.dates import RUSSIAN_MONTHS
from daybook.schemas import MEASURE_TYPES, MEASURES


def nan_to_null_sql(column: str) -> str:
    """Convert NaN to null. DuckDB would optimise ``isnan`` away, as Parquet statistics omit NaN."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


_MEASURES = ", ".join(MEASURES)
_TYPED_MEASURES = ", ".join(
    f"{nan_to_null_sql(name)}::{dtype.simpleString()} AS {name}"
    for name, dtype in MEASURE_TYPES.items()
)
_MONTH = "year(date)::INT AS year, month(date)::INT AS month"
_LABEL = f"day(date) || ' ' || {list(RUSSIAN_MONTHS)}[month(date)] || ' ' || year(date)"
_SUNNY_DAYS = "count(*) FILTER (weather_code IN (0, 1)) AS sunny_days"
_WARM_DAYS = "count(*) FILTER (temperature_2m_max >= 20) AS warm_days"
_HOTTEST_FIRST = "temperature_2m_max DESC NULLS LAST, date"
_WINDIEST_FIRST = "wind_speed_10m_max DESC NULLS LAST, date"
_NEWEST_FIRST = "fetched_at DESC, request_id DESC"
ON_EARTH = f"abs({nan_to_null_sql('latitude')}) <= 90 AND abs({nan_to_null_sql('longitude')}) <= 180"

DAYS = f"SELECT DISTINCT location_id, date, {_TYPED_MEASURES} FROM daily_weather"

REPORT_COLUMNS = f"""
{_SUNNY_DAYS}, {_WARM_DAYS},
coalesce(array_to_string(list({_LABEL} ORDER BY {_HOTTEST_FIRST})[:3], ', '), '') AS extreme_days
"""

_STEPS = "greatest(0, ceil((daily.time_end::HUGEINT - daily.time_start) / daily.interval_seconds))"

_VERDICT = f"""
CASE WHEN daily.time_start IS NULL OR daily.time_end IS NULL THEN 'no_axis'
     WHEN utc_offset_seconds IS NULL THEN 'no_offset'
     WHEN daily.interval_seconds IS DISTINCT FROM 86400 THEN 'bad_interval'
     WHEN len(daily.variables) IS DISTINCT FROM 6 OR list_count(daily.variables) < 6
       THEN 'bad_variables'
     WHEN len([v FOR v IN daily.variables IF len(v) = {_STEPS}]) < 6 THEN 'length_mismatch'
     ELSE 'sound' END
"""

_ENTRIES = ", ".join(
    f"daily.variables[{index}][position + 1] AS {name}"
    for index, name in enumerate(MEASURES, 1)
)

# Requires a relation named "responses".
_UNPACKED = f"""
SELECT * REPLACE ({_TYPED_MEASURES}),
       make_timestamp((seconds + utc_offset_seconds) * 1000000)::DATE AS date
FROM (SELECT * EXCLUDE (daily), daily.time_start + position * daily.interval_seconds AS seconds,
             {_ENTRIES}
      FROM (SELECT *, unnest(range(len(daily.variables[1]))) AS position FROM responses))
"""

_SOUND = f"SELECT DISTINCT ON (request_id) * FROM weather_responses WHERE {_VERDICT} = 'sound'"

_NEWEST_SOUND = f"""
FROM ({_SOUND}) QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY {_NEWEST_FIRST}) = 1
"""

NEWEST_DECODED_DAYS = f"""
WITH responses AS ({_SOUND})
SELECT location_id, date, {_MEASURES}, request_id FROM ({_UNPACKED})
QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY {_NEWEST_FIRST}) = 1
"""

WEATHER_FETCH = """
WITH tries AS (
  SELECT location_id,
         coalesce(min(attempt) FILTER (status = 200 AND attempt BETWEEN 1 AND 6), 6) AS attempt
  FROM locations LEFT JOIN service_replies USING (location_id) GROUP BY location_id)
SELECT DISTINCT location_id, attempt AS attempts, status IS NOT DISTINCT FROM 200 AS fetched,
       status AS last_status, CASE WHEN status = 200 THEN body END AS body
FROM tries LEFT JOIN service_replies USING (location_id, attempt)
"""

_WHOLE = ("NULL", "BIGINT", "UBIGINT")
_NUMBER = (*_WHOLE, "DOUBLE")
_JSON_TYPES = {
    "location_id": _WHOLE,
    "latitude": _NUMBER,
    "longitude": _NUMBER,
    "elevation": _NUMBER,
    "timezone": ("NULL", "VARCHAR"),
    "timezone_abbreviation": ("NULL", "VARCHAR"),
    "utc_offset_seconds": _WHOLE,
    "daily": ("NULL", "OBJECT"),
    "daily.time_start": _WHOLE,
    "daily.time_end": _WHOLE,
    "daily.interval_seconds": _WHOLE,
    "daily.variables": ("NULL", "ARRAY"),
}
_FIELDS_FIT = " AND ".join(
    f"coalesce(json_type(doc, '$.{path}'), 'NULL') IN {types}"
    for path, types in _JSON_TYPES.items()
)

# Requires a relation named "replies".
_PARSED = f"""
SELECT * EXCLUDE (doc), unnest(json_transform(CASE WHEN parsed THEN doc END, '{{
  "latitude": "DOUBLE", "longitude": "DOUBLE", "elevation": "DOUBLE", "timezone": "VARCHAR",
  "timezone_abbreviation": "VARCHAR", "utc_offset_seconds": "INT",
  "daily": {{"time_start": "BIGINT", "time_end": "BIGINT", "interval_seconds": "INT",
            "variables": [["DOUBLE"]]}}}}'))
FROM (SELECT *, coalesce(json_type(doc) = 'OBJECT' AND {_FIELDS_FIT}
          AND list_has_all(['NULL', 'ARRAY'], json_type(doc, '$.daily.variables[*]'))
          AND list_has_all({list(_NUMBER)}, json_type(doc, '$.daily.variables[*][*]')), false)
          AS parsed
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM replies))
"""

RESPONSE_JSON_INGEST = f"""
WITH replies AS (SELECT DISTINCT * FROM service_replies WHERE status = 200)
SELECT location_id, attempt, parsed, latitude, longitude, elevation, timezone,
       timezone_abbreviation, utc_offset_seconds, unnest(daily)
FROM ({_PARSED})
"""

WEATHER_REPORT = f"""
WITH replies AS ({WEATHER_FETCH}), responses AS (FROM ({_PARSED}) WHERE {_VERDICT} = 'sound')
SELECT location_id, {REPORT_COLUMNS}
FROM (SELECT location_id FROM responses) LEFT JOIN ({_UNPACKED}) USING (location_id)
GROUP BY location_id
"""

WEATHER_OUTAGE_RECOVERY = f"""
WITH replies AS (SELECT DISTINCT * FROM service_replies),
judged AS (
  SELECT location_id, attempt, status,
         CASE WHEN status = 200 AND {_VERDICT} = 'sound' THEN len(daily.variables[1]) END AS days
  FROM ({_PARSED})),
first_run AS (
  SELECT location_id, attempt AS made, days IS NOT NULL AS loaded
  FROM (SELECT location_id, attempts AS attempt FROM ({WEATHER_FETCH}))
  LEFT JOIN judged USING (location_id, attempt)),
both_runs AS (
  SELECT location_id, loaded, if(loaded, made,
           least(min(attempt) FILTER (status = 200 AND attempt > made), made + 6)) AS attempt
  FROM first_run LEFT JOIN judged USING (location_id) GROUP BY location_id, loaded, made)
SELECT location_id, attempt AS calls, status AS last_status,
       CASE WHEN loaded THEN 'loaded' WHEN days IS NULL THEN 'failed'
            ELSE 'recovered' END AS outcome,
       coalesce(days, 0) AS stored_days
FROM both_runs LEFT JOIN judged USING (location_id, attempt)
"""

WEATHER_REFRESH_REPLAY = f"""
WITH replies AS ({WEATHER_FETCH}),
checked AS (
  SELECT *, CASE WHEN NOT fetched THEN 'not_fetched' WHEN NOT parsed THEN 'not_parsed'
                 ELSE {_VERDICT} END AS verdict
  FROM ({_PARSED})),
responses AS (SELECT location_id, utc_offset_seconds, daily FROM checked WHERE verdict = 'sound')
SELECT location_id, attempts, last_status, verdict, count(date) AS day_count,
       min(date) AS first_date, max(date) AS last_date
FROM checked LEFT JOIN ({_UNPACKED}) USING (location_id) GROUP BY ALL
"""

WEATHER_REQUEST_PARAMETERS = f"""
SELECT DISTINCT request_id, location_id, latitude, longitude,
       strftime(asked - to_months(coalesce(months, 2)), '%Y-%m-%d') AS start_date,
       strftime(asked, '%Y-%m-%d') AS end_date, {list(MEASURES)} AS daily, 'ms' AS wind_speed_unit,
       coalesce(timezone, 'Europe/Moscow') AS timezone
FROM (SELECT *, make_timestamp(epoch_us(requested_at)) AS asked FROM weather_requests)
JOIN locations USING (location_id) WHERE {ON_EARTH}
"""

RESPONSE_VALIDATION = f"""
SELECT DISTINCT request_id, location_id, {_VERDICT} AS verdict,
       CASE WHEN verdict = 'sound' THEN len(daily.variables[1]) END::INT AS day_count
FROM weather_responses
"""

PENDING_WEATHER_REQUESTS = f"""
SELECT DISTINCT request_id, q.location_id, requested_at, coalesce(months, 2) AS months,
       CASE WHEN verdict IS NULL THEN 'unanswered' ELSE 'unsound' END AS reason
FROM weather_requests q LEFT JOIN ({RESPONSE_VALIDATION}) USING (request_id)
WHERE verdict IS DISTINCT FROM 'sound'
"""

WEATHER_REQUEST_CACHE = f"""
WITH asked AS (
  SELECT DISTINCT request_id, location_id, requested_at, coalesce(months, 2) AS months,
         make_timestamp(epoch_us(requested_at))::DATE AS asked_on
  FROM weather_requests)
SELECT request_id, location_id, requested_at, EXISTS (
         FROM asked e JOIN ({_SOUND}) r USING (request_id)
         WHERE e.location_id = q.location_id AND e.months = q.months AND e.asked_on = q.asked_on
           AND epoch_us(q.requested_at) - epoch_us(r.fetched_at) BETWEEN 1 AND 3600000000) AS cached
FROM asked q
"""

RESPONSE_METADATA = f"""
SELECT location_id, request_id, {nan_to_null_sql("latitude")} AS latitude,
       {nan_to_null_sql("longitude")} AS longitude,
       {nan_to_null_sql("elevation")} AS elevation,
       timezone, timezone_abbreviation, utc_offset_seconds
FROM weather_responses
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY {_NEWEST_FIRST}) = 1
"""

DECODE_DAILY_SERIES = f"""
WITH responses AS (
  SELECT DISTINCT ON (request_id) * FROM weather_responses
  WHERE daily.time_start IS NOT NULL AND daily.time_end IS NOT NULL AND daily.interval_seconds > 0
    AND len(daily.variables) = 6 AND len([v FOR v IN daily.variables IF len(v) = {_STEPS}]) = 6)
SELECT request_id, position::INT AS position, location_id, to_timestamp(seconds) AS instant,
       make_timestamp(seconds * 1000000)::DATE AS utc_date, date AS local_date, {_MEASURES}
FROM ({_UNPACKED})
"""

WEATHER_TABLE_REPLACE = f"""
WITH responses AS ({_NEWEST_SOUND}) SELECT location_id, date, {_MEASURES} FROM ({_UNPACKED})
"""

WEATHER_UPSERT = f"""
WITH answered AS ({NEWEST_DECODED_DAYS})
FROM answered
UNION ALL
SELECT *, NULL FROM ({DAYS}) ANTI JOIN answered USING (location_id, date)
"""

WEATHER_DATABASE_LOAD = DAYS

WEATHER_LOAD_RECONCILE = f"""
WITH responses AS ({_NEWEST_SOUND}),
expected AS (SELECT location_id, date, [{_MEASURES}] AS sent FROM ({_UNPACKED})),
kept AS (SELECT location_id, date, [{_MEASURES}] AS found FROM ({DAYS}))
SELECT location_id, request_id, count(sent) AS expected_days,
       count(sent) FILTER (found IS NULL) AS missing_days,
       count(found) FILTER (found IS DISTINCT FROM sent) AS changed_days,
       count(found) FILTER (found IS NOT DISTINCT FROM sent) AS equal_days
FROM responses LEFT JOIN expected USING (location_id) LEFT JOIN kept USING (location_id, date)
GROUP BY ALL
"""

WEATHER_REVISION_HISTORY = f"""
WITH responses AS ({_SOUND}),
changes AS (
  FROM ({_UNPACKED})
  QUALIFY [{_MEASURES}] IS DISTINCT FROM
          lag([{_MEASURES}]) OVER (PARTITION BY location_id, date ORDER BY fetched_at, request_id))
SELECT location_id, date, row_number() OVER timeline::INT AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER timeline AS valid_to, {_MEASURES}
FROM changes WINDOW timeline AS (PARTITION BY location_id, date ORDER BY fetched_at, request_id)
"""

_FRAMES = r"""
SELECT * REPLACE (timezone('Europe/Moscow', instant)::DATE AS date)
FROM (SELECT *, CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])'
                            || '(:[0-5]\d){2}(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)) *')
                     THEN try_cast(trim(date) AS TIMESTAMPTZ) END AS instant
      FROM weather_frames)
"""

FRAME_DATE_LABELS = f"""
SELECT row_id, instant, {_MONTH}, day(date)::INT AS day, date::VARCHAR AS iso_date,
       {_LABEL} AS formatted_date
FROM ({_FRAMES})
"""

WEATHER_FRAME_LOAD = f"""
SELECT location_id, date, row_id, {_TYPED_MEASURES} FROM ({_FRAMES})
WHERE location_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY row_id) = 1
"""

WEATHER_QUALITY_PROFILE = f"""
SELECT location_id, sum(copies)::BIGINT AS row_count, count(*) AS day_count,
       count(*) FILTER (copies > 1) AS repeated_days, min(date) AS first_date,
       max(date) AS last_date, last_date - first_date + 1 - day_count AS absent_days,
       count(*) FILTER (list_count([{_MEASURES}]) < 6) AS incomplete_days,
       count(*) FILTER (temperature_2m_min > temperature_2m_max OR wind_speed_10m_max < 0)
         AS impossible_days
FROM (SELECT location_id, date, {_TYPED_MEASURES}, count(*) AS copies
      FROM daily_weather GROUP BY ALL)
GROUP BY location_id
"""

TRAILING_MONTHS_WEATHER = f"""
SELECT *, coalesce(weather_code IN (0, 1), false) AS sunny,
       coalesce(temperature_2m_max >= 20, false) AS warm
FROM ({DAYS}) WHERE date BETWEEN DATE '2024-06-30' AND DATE '2024-08-31'
"""

SUNNY_WARM_DAY_COUNTS = f"""
SELECT location_id, count(*) AS day_count, {_SUNNY_DAYS}, {_WARM_DAYS},
       count(*) FILTER (weather_code IN (0, 1) AND temperature_2m_max >= 20) AS sunny_warm_days
FROM ({DAYS}) GROUP BY ALL
"""

WEATHER_MONTHLY_SUMMARY = f"""
SELECT location_id, year, month, count(*) AS day_count, {_SUNNY_DAYS}, {_WARM_DAYS},
       avg(temperature_2m_max) AS mean_high, max(temperature_2m_max) AS max_high,
       min(temperature_2m_min) AS min_low, max(wind_speed_10m_max) AS max_wind,
       first(weather_code ORDER BY frequency DESC, weather_code) AS usual_code
FROM (SELECT *, {_MONTH}, count(weather_code) OVER (
               PARTITION BY location_id, year(date), month(date), weather_code) AS frequency
      FROM ({DAYS}))
GROUP BY ALL
"""

SUNNIEST_LOCATION_BY_MONTH = f"""
SELECT year, month, location_id, name, sunny_days
FROM (SELECT {_MONTH}, location_id, {_SUNNY_DAYS} FROM ({DAYS}) GROUP BY ALL)
LEFT JOIN locations USING (location_id)
QUALIFY rank() OVER (PARTITION BY year, month ORDER BY sunny_days DESC) = 1
"""

HOTTEST_DAYS = f"""
SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY {_HOTTEST_FIRST})::INT AS position,
       date, temperature_2m_max, {_LABEL} AS formatted_date
FROM ({DAYS}) QUALIFY position <= 3
"""

WINDIEST_DAYS = f"""
SELECT location_id,
       row_number() OVER (PARTITION BY location_id ORDER BY {_WINDIEST_FIRST})::INT AS position,
       date, wind_speed_10m_max
FROM ({DAYS}) QUALIFY position <= 3
"""

TOP_DAY_CANDIDATES = f"""
WITH hot AS ({HOTTEST_DAYS})
SELECT location_id, 'temperature' AS branch, position, date, temperature_2m_max,
       NULL::DOUBLE AS wind_speed_10m_max, true AS kept
FROM hot
UNION ALL
SELECT location_id, 'wind', windy.position, date, NULL, wind_speed_10m_max, hot.position IS NULL
FROM ({WINDIEST_DAYS}) windy LEFT JOIN hot USING (location_id, date)
"""

EXTREME_DAYS = f"""
SELECT position, location_id, date, temperature_2m_max, formatted_date FROM ({HOTTEST_DAYS})
"""

EXTREME_DAYS_OVERALL = f"""
WITH listed AS (
  SELECT row_number() OVER (ORDER BY {_HOTTEST_FIRST}, location_id) AS place,
         location_id, date, temperature_2m_max
  FROM ({DAYS}) QUALIFY place <= 3
  UNION ALL
  SELECT 3 + row_number() OVER (ORDER BY {_WINDIEST_FIRST}, location_id) AS place,
         location_id, date, NULL
  FROM ({DAYS}) QUALIFY place <= 6)
SELECT row_number() OVER (ORDER BY place)::INT AS position, location_id, date, temperature_2m_max,
       {_LABEL} AS formatted_date
FROM (FROM listed QUALIFY place = min(place) OVER (PARTITION BY date)) QUALIFY position <= 3
"""

HOT_AND_WINDY_DAYS = f"""
WITH known AS (
  SELECT location_id, date, temperature_2m_max AS high, wind_speed_10m_max AS wind FROM ({DAYS})
  WHERE high IS NOT NULL AND wind IS NOT NULL)
SELECT location_id, date, high AS temperature_2m_max, wind AS wind_speed_10m_max FROM known d
WHERE NOT EXISTS (FROM known o WHERE o.location_id = d.location_id AND o.high >= d.high
                  AND o.wind >= d.wind AND (o.high > d.high OR o.wind > d.wind))
"""

WEATHER_REPORT_BACKFILL = f"""
SELECT location_id, as_of, {REPORT_COLUMNS}
FROM (SELECT DISTINCT location_id, last_day(date) AS as_of FROM daily_weather)
JOIN ({DAYS}) USING (location_id)
WHERE date BETWEEN as_of - INTERVAL 2 MONTHS AND as_of GROUP BY location_id, as_of
"""

WARM_SPELLS = f"""
WITH marked AS (
  SELECT *,
         lag(date) OVER (PARTITION BY location_id ORDER BY date) IS DISTINCT FROM date - 1 AS opens
  FROM ({DAYS}) WHERE temperature_2m_max >= 20)
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count,
       max(temperature_2m_max) AS peak_high
FROM (SELECT *, count_if(opens) OVER (PARTITION BY location_id ORDER BY date) AS spell FROM marked)
GROUP BY location_id, spell
"""

TEMPERATURE_ANOMALIES = f"""
SELECT location_id, date, temperature_2m_max,
       avg(temperature_2m_max) OVER (PARTITION BY location_id, month(date)) AS normal_high,
       temperature_2m_max - normal_high AS anomaly,
       coalesce(temperature_2m_max > max(temperature_2m_max) OVER earlier, false) AS record_high
FROM ({DAYS}) WHERE temperature_2m_max IS NOT NULL
WINDOW earlier AS (PARTITION BY location_id, month(date) ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

WEATHER_GAPS = """
WITH wanted AS (
  SELECT location_id, DATE '2022-09-01' + unnest(range(731))::INT AS date FROM locations),
lacking AS (
  SELECT *, date - row_number() OVER (PARTITION BY location_id ORDER BY date)::INT AS gap
  FROM wanted ANTI JOIN daily_weather USING (location_id, date))
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count
FROM lacking GROUP BY location_id, gap
"""

WEATHER_BACKFILL_REQUESTS = f"""
WITH gaps AS ({WEATHER_GAPS}),
openers AS (
  FROM gaps g WHERE NOT EXISTS (FROM gaps e WHERE e.location_id = g.location_id
                                AND g.start_date - e.end_date BETWEEN 1 AND 31))
SELECT g.location_id, latitude, longitude, o.start_date::VARCHAR AS start_date,
       max(g.end_date)::VARCHAR AS end_date, {list(MEASURES)} AS daily, 'ms' AS wind_speed_unit,
       coalesce(timezone, 'Europe/Moscow') AS timezone, sum(g.day_count)::BIGINT AS absent_days
FROM gaps g
ASOF JOIN openers o ON o.location_id = g.location_id AND g.start_date >= o.start_date
JOIN locations l ON l.location_id = g.location_id
WHERE {ON_EARTH} GROUP BY ALL
"""

WEATHER_GAP_FILL = f"""
WITH known AS (
  SELECT location_id, date, temperature_2m_max AS high FROM ({DAYS}) WHERE high IS NOT NULL),
calendar AS (
  SELECT location_id, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date
  FROM known GROUP BY location_id)
SELECT c.location_id, c.date,
       CASE WHEN a.date = b.date THEN a.high
            ELSE a.high + (b.high - a.high) * (c.date - a.date) / (b.date - a.date)
       END AS temperature_2m_max,
       a.date < b.date AS filled
FROM calendar c
ASOF JOIN known a ON a.location_id = c.location_id AND c.date >= a.date
ASOF JOIN known b ON b.location_id = c.location_id AND c.date <= b.date
"""


def _linear_regression_sql(relation: str) -> str:
    """Regress y on u and v per ``series``, solving the normal equations with Cramer's rule."""
    return f"""
    SELECT series, count(*) AS n, var_pop(u) * var_pop(v) - covar_pop(u, v) ** 2 AS determinant,
           CASE WHEN determinant > 1e-9 THEN determinant END AS divisor,
           (covar_pop(u, y) * var_pop(v) - covar_pop(v, y) * covar_pop(u, v)) / divisor AS b,
           (covar_pop(v, y) * var_pop(u) - covar_pop(u, y) * covar_pop(u, v)) / divisor AS c,
           avg(y) - b * avg(u) - c * avg(v) AS a
    FROM {relation} WHERE y + u + v IS NOT NULL GROUP BY series
    """


SEASONAL_TEMPERATURE_FIT = f"""
WITH points AS (
  SELECT location_id AS series, temperature_2m_max AS y,
         2 * pi() * (date - DATE '1970-01-01') / 365.25 AS x, cos(x) AS u, sin(x) AS v
  FROM ({DAYS}))
SELECT series AS location_id, n AS day_count, a AS level, b AS cos_weight, c AS sin_weight,
       sqrt(avg((y - a - b * u - c * v) ** 2)) AS rmse
FROM points JOIN ({_linear_regression_sql("points")}) USING (series) WHERE n >= 180 GROUP BY ALL
"""

APPARENT_TEMPERATURE_MODEL = f"""
WITH points AS (
  SELECT location_id, date, 0 AS series, apparent_temperature_max AS y, temperature_2m_max AS u,
         wind_speed_10m_max AS v
  FROM ({DAYS}))
SELECT location_id, date, a + b * u + c * v AS estimated_apparent_max
FROM points LEFT JOIN ({_linear_regression_sql("points")}) USING (series) WHERE y IS NULL AND u + v IS NOT NULL
"""

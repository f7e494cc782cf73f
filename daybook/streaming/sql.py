"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from daybook.plans.advertising.sql import RANKED_MONTHS
from daybook.plans.weather.sql import DAYS, NEWEST_DECODED_DAYS, REPORT_COLUMNS

STREAM_CAMPAIGN_DAILY_TOTALS = """
SELECT date, campaign_id, sum(clicks)::BIGINT AS total_clicks,
       sum(cost)::DECIMAL(28, 2) AS total_cost, max(loaded_at) AS last_loaded_at
FROM ad_stats GROUP BY ALL
"""

STREAM_MONTHLY_LEADERS = f"""
WITH ranked AS ({RANKED_MONTHS})
SELECT year, month, 'clicks' AS measure, campaign_id, total_clicks, total_cost
FROM ranked WHERE click_rank = 1
UNION ALL
SELECT year, month, 'cost', campaign_id, total_clicks, total_cost FROM ranked WHERE cost_rank = 1
"""

STREAM_DEVICE_SLIDING_CLICKS = """
SELECT start_date, start_date + 6 AS end_date, device, sum(clicks)::BIGINT AS total_clicks
FROM (SELECT date - unnest(range(7))::INT AS start_date, device, clicks FROM ad_stats)
WHERE start_date IS NOT NULL GROUP BY ALL
"""

STREAM_WEATHER_UPSERT = NEWEST_DECODED_DAYS

STREAM_WEATHER_REPORT = (
    f"SELECT location_id, {REPORT_COLUMNS} FROM ({DAYS}) GROUP BY location_id"
)

STREAM_REQUEST_OUTCOMES = """
SELECT DISTINCT q.request_id, q.location_id, requested_at, fetched_at IS NOT NULL AS answered,
       (epoch_us(fetched_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM weather_requests q
LEFT JOIN weather_responses r
  ON r.request_id = q.request_id
 AND epoch_us(fetched_at) - epoch_us(requested_at) BETWEEN 0 AND 3600000000
"""

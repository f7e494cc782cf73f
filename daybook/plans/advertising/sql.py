"""DuckDB reference SQL that the tests use to verify the advertising query results.

These statements run on a single machine and favour clear correctness over performance.
"""

from daybook.plans.weather.sql import nan_to_null_sql

_CLICKS = "sum(clicks)::BIGINT AS total_clicks"
_COST = "sum(cost)::DECIMAL(28, 2) AS total_cost"
_MONTH = "year(date)::INT AS year, month(date)::INT AS month"
_ATTRIBUTED = "date IS NOT NULL AND campaign_id IS NOT NULL"
_MONTHS = f"SELECT {_MONTH}, campaign_id, {_CLICKS}, {_COST} FROM ad_stats GROUP BY ALL"

_DAYS = f"""
SELECT campaign_id, date, {_CLICKS}, {_COST} FROM ad_stats WHERE {_ATTRIBUTED} GROUP BY ALL
"""

RANKED_MONTHS = f"""
SELECT *, rank() OVER (one_month ORDER BY total_clicks DESC NULLS FIRST)::INT AS click_rank,
       dense_rank() OVER (one_month ORDER BY total_cost DESC NULLS FIRST)::INT AS cost_rank
FROM ({_MONTHS}) WINDOW one_month AS (PARTITION BY year, month)
"""

CAMPAIGN_DAILY_TOTALS = f"""
SELECT date, campaign_id, {_CLICKS}, {_COST} FROM ad_stats
GROUP BY ALL ORDER BY date NULLS LAST, campaign_id NULLS LAST
"""

MOST_CLICKED_CAMPAIGN = f"""
SELECT year, month, campaign_id, total_clicks FROM ({RANKED_MONTHS}) WHERE click_rank = 1
ORDER BY year NULLS LAST, month NULLS LAST, campaign_id NULLS LAST
"""

MOST_EXPENSIVE_CAMPAIGN = f"""
SELECT year, month, campaign_id, total_cost FROM ({RANKED_MONTHS}) WHERE cost_rank = 1
ORDER BY year NULLS LAST, month NULLS LAST, campaign_id NULLS LAST
"""

CAMPAIGN_DEVICE_CLICKS = f"""
SELECT campaign_id, device, {_CLICKS} FROM ad_stats
GROUP BY ALL ORDER BY campaign_id NULLS LAST, device NULLS LAST
"""

CAMPAIGN_MONTHLY_TOTALS = f"""
SELECT *, CASE WHEN total_clicks > 0 THEN total_cost::DOUBLE / total_clicks END AS cost_per_click
FROM ({_MONTHS})
"""

CAMPAIGN_DEVICE_SHARES = """
WITH sums AS (
  SELECT campaign_id,
    coalesce(sum(clicks) FILTER (kind = 'desktop'), 0)::BIGINT AS desktop_clicks,
    coalesce(sum(clicks) FILTER (kind = 'mobile'), 0)::BIGINT AS mobile_clicks,
    coalesce(sum(clicks) FILTER (kind = 'tablet'), 0)::BIGINT AS tablet_clicks,
    coalesce(sum(clicks), 0)::BIGINT AS total
  FROM (SELECT *, lower(regexp_extract(device, '^ *([A-Za-z]+) *$', 1)) AS kind FROM ad_stats)
  GROUP BY ALL)
SELECT * EXCLUDE (total), total - desktop_clicks - mobile_clicks - tablet_clicks AS other_clicks,
       CASE WHEN total > 0 THEN desktop_clicks / total END AS desktop_share,
       CASE WHEN total > 0 THEN mobile_clicks / total END AS mobile_share,
       CASE WHEN total > 0 THEN tablet_clicks / total END AS tablet_share,
       CASE WHEN total > 0 THEN other_clicks / total END AS other_share
FROM sums
"""

AD_SUBTOTALS = f"""
SELECT grouping(month_start) = 0 AS by_month, grouping(campaign_id) = 0 AS by_campaign,
       grouping(device) = 0 AS by_device, month_start, campaign_id, device, {_CLICKS}, {_COST}
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM ad_stats)
GROUP BY CUBE (month_start, campaign_id, device) HAVING count(*) > 0
"""

MONTHLY_CLICK_RANK = f"""
SELECT year, month, campaign_id, total_clicks, click_rank FROM ({RANKED_MONTHS})
"""

MONTHLY_COST_DENSE_RANK = f"""
SELECT year, month, campaign_id, total_cost, cost_rank FROM ({RANKED_MONTHS})
"""

MONTHLY_LEADER_COMPARISON = f"""
SELECT year, month, campaign_id, name, total_clicks, total_cost, click_rank, cost_rank
FROM ({RANKED_MONTHS}) LEFT JOIN campaigns USING (campaign_id)
WHERE click_rank = 1 OR cost_rank = 1
"""

TOP_CAMPAIGNS_BY_DEVICE = f"""
SELECT *,
       rank() OVER (PARTITION BY year, month, device ORDER BY total_clicks DESC)::INT AS click_rank
FROM (SELECT {_MONTH}, device, campaign_id, {_CLICKS} FROM ad_stats GROUP BY ALL)
WHERE total_clicks IS NOT NULL QUALIFY click_rank <= 3
"""

CAMPAIGN_SPEND_CONCENTRATION = f"""
WITH running AS (
  SELECT *, row_number() OVER dearest_first AS position,
         sum(total_cost) OVER dearest_first AS so_far,
         sum(total_cost) OVER (PARTITION BY year, month) AS spending
  FROM ({_MONTHS}) WHERE year IS NOT NULL AND campaign_id IS NOT NULL AND total_cost > 0
  WINDOW dearest_first AS (PARTITION BY year, month ORDER BY total_cost DESC, campaign_id))
SELECT year, month, campaign_id, position::INT AS position, total_cost,
       so_far::DOUBLE / spending::DOUBLE AS cumulative_share
FROM running WHERE (so_far - total_cost) * 5 < spending * 4
"""

CAMPAIGN_MONTH_OVER_MONTH = f"""
WITH months AS (FROM ({_MONTHS}) WHERE year IS NOT NULL AND campaign_id IS NOT NULL)
SELECT m.campaign_id, m.year, m.month, m.total_clicks, m.total_cost,
       m.total_clicks - b.total_clicks AS click_change,
       (m.total_cost - b.total_cost)::DECIMAL(28, 2) AS cost_change
FROM months m
LEFT JOIN months b
  ON b.campaign_id = m.campaign_id AND b.year * 12 + b.month + 1 = m.year * 12 + m.month
"""

CAMPAIGN_ROLLING_TOTALS = f"""
SELECT campaign_id, date, sum(total_clicks) OVER week::BIGINT AS clicks_7d,
       sum(total_cost) OVER week::DECIMAL(28, 2) AS cost_7d,
       sum(total_cost) OVER month_so_far::DECIMAL(28, 2) AS month_to_date_cost
FROM ({_DAYS})
WINDOW week AS (PARTITION BY campaign_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       month_so_far AS (PARTITION BY campaign_id, year(date), month(date) ORDER BY date)
"""

CAMPAIGN_SPEND_OUTLIERS = f"""
SELECT campaign_id, date, total_cost, count(*) OVER history::INT AS history_days,
       median(total_cost::DECIMAL(29, 3)) OVER history AS median_cost
FROM ({_DAYS}) WHERE total_cost IS NOT NULL
WINDOW history AS (PARTITION BY campaign_id ORDER BY date
                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
QUALIFY history_days >= 14 AND median_cost > 0 AND total_cost > 3 * median_cost
"""

AD_QUALITY_PROFILE = """
SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (date IS NULL OR campaign_id IS NULL OR device IS NULL) AS null_key_rows,
       count(*) FILTER (clicks IS NULL OR cost IS NULL) AS null_amount_rows,
       count(*) FILTER (clicks < 0 OR cost < 0) AS negative_rows,
       count(*) FILTER (date + 1 < make_timestamp(epoch_us(loaded_at))::DATE) AS late_rows,
       count(*) - count(DISTINCT (date, campaign_id, device, clicks, cost, loaded_at))
         AS repeated_rows
FROM ad_stats GROUP BY ALL
"""

AD_REPORTING_LAG = f"""
SELECT *, sum(row_count) OVER so_far / sum(row_count) OVER in_all AS rows_loaded,
       CASE WHEN sum(total_cost) OVER in_all > 0
            THEN coalesce(sum(total_cost) OVER so_far, 0)::DOUBLE / sum(total_cost) OVER in_all
       END AS cost_loaded
FROM (SELECT {_MONTH}, (make_timestamp(epoch_us(loaded_at))::DATE - date)::INT AS lag_days,
             count(*) AS row_count, {_COST}
      FROM ad_stats WHERE date IS NOT NULL GROUP BY ALL)
WINDOW in_all AS (PARTITION BY year, month), so_far AS (in_all ORDER BY lag_days)
"""

APPROX_HEAVY_CAMPAIGNS = f"""
SELECT year, month, campaign_id, total_clicks AS estimated_clicks,
       sum(total_clicks) OVER (PARTITION BY year, month)::BIGINT AS month_clicks
FROM (SELECT {_MONTH}, campaign_id, {_CLICKS} FROM ad_stats
      WHERE {_ATTRIBUTED} AND clicks > 0 GROUP BY ALL)
QUALIFY estimated_clicks::HUGEINT * 100 >= month_clicks
"""

DAILY_DEMAND_INDEX = f"""
WITH RECURSIVE cells AS MATERIALIZED (FROM ({_DAYS}) WHERE total_clicks > 0),
fit AS (
  SELECT 0 AS iteration, date, count(*) AS campaign_count, 1::DOUBLE AS strength
  FROM cells GROUP BY date
  UNION ALL
  SELECT iteration + 1, date, count(*), sum(total_clicks) / sum(size)
  FROM (SELECT iteration, date, total_clicks,
               sum(total_clicks) OVER campaign / sum(strength) OVER campaign AS size
        FROM cells JOIN fit USING (date) WHERE iteration < 20
        WINDOW campaign AS (PARTITION BY campaign_id))
  GROUP BY iteration, date)
SELECT date, campaign_count, strength / avg(strength) OVER () AS demand_index
FROM fit WHERE iteration = 20
"""

_WITH_WEATHER = f"""
SELECT s.*, weather_code IN (0, 1) AS sunny,
       {nan_to_null_sql("temperature_2m_max")} AS high
FROM ad_stats s
LEFT JOIN campaigns c USING (campaign_id)
LEFT JOIN (SELECT DISTINCT * FROM daily_weather) w
  ON w.location_id = c.location_id AND w.date = s.date
"""

CAMPAIGN_CLICKS_BY_WEATHER = f"""
SELECT campaign_id, sunny, high >= 20 AS warm, count(DISTINCT date) AS day_count, {_CLICKS}, {_COST}
FROM ({_WITH_WEATHER}) GROUP BY ALL
"""

# With one binary predictor the fit is two parallel lines, with a slope pooled across both groups.
CAMPAIGN_WEATHER_RESPONSE = f"""
WITH days AS (
  SELECT campaign_id, date, sunny, high, sum(clicks)::DOUBLE AS total FROM ({_WITH_WEATHER})
  WHERE clicks IS NOT NULL AND sunny IS NOT NULL AND high IS NOT NULL GROUP BY ALL),
kinds AS (
  SELECT campaign_id, sunny, count(*) AS n, avg(total) AS mean_total, avg(high) AS mean_high,
         regr_sxy(total, high) AS sxy, regr_sxx(total, high) AS sxx, min(high) < max(high) AS varies
  FROM days GROUP BY ALL),
lines AS (
  SELECT *, sum(sxy) OVER campaign / sum(sxx) OVER campaign AS slope,
         mean_total - slope * mean_high AS base
  FROM kinds WINDOW campaign AS (PARTITION BY campaign_id))
SELECT campaign_id, sum(n)::BIGINT AS day_count, max(base) FILTER (NOT sunny) AS intercept,
       max(base) FILTER (sunny) - intercept AS sunny_effect, max(slope) AS degree_effect
FROM lines GROUP BY campaign_id HAVING day_count >= 30 AND count(*) = 2 AND bool_or(varies)
"""

AD_REPORTS_PUBLISH = f"""
SELECT 'daily_totals' AS report, count(*) AS row_count, sum(total_clicks)::BIGINT AS total_clicks,
       sum(total_cost)::DECIMAL(28, 2) AS total_cost
FROM ({CAMPAIGN_DAILY_TOTALS})
UNION ALL
SELECT 'device_clicks', count(*), sum(total_clicks)::BIGINT, NULL FROM ({CAMPAIGN_DEVICE_CLICKS})
UNION ALL
SELECT 'most_clicked', count(*), sum(total_clicks)::BIGINT, NULL FROM ({MOST_CLICKED_CAMPAIGN})
UNION ALL
SELECT 'most_expensive', count(*), NULL, sum(total_cost)::DECIMAL(28, 2)
FROM ({MOST_EXPENSIVE_CAMPAIGN})
"""

AD_REPORTS_CATALOG = f"""
SELECT report, date, year, month, campaign_id, device, total_clicks, total_cost FROM (
  SELECT 'daily_totals' AS report, * FROM ({CAMPAIGN_DAILY_TOTALS})
  UNION ALL BY NAME SELECT 'device_clicks' AS report, * FROM ({CAMPAIGN_DEVICE_CLICKS})
  UNION ALL BY NAME SELECT 'most_clicked' AS report, * FROM ({MOST_CLICKED_CAMPAIGN})
  UNION ALL BY NAME SELECT 'most_expensive' AS report, * FROM ({MOST_EXPENSIVE_CAMPAIGN}))
"""

AD_TABLE_MAINTENANCE = f"""
SELECT date, CASE WHEN loaded_at < TIMESTAMPTZ '2023-09-01 00:00:00Z' THEN 1
                  WHEN loaded_at < TIMESTAMPTZ '2024-08-15 00:00:00Z' THEN 2
                  ELSE 3 END AS load_number,
       count(*) AS row_count, {_CLICKS}, {_COST}
FROM ad_stats GROUP BY ALL
"""

DAILY_TOTALS_SORTED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY date NULLS LAST, campaign_id NULLS LAST) AS line_number, *
FROM ({CAMPAIGN_DAILY_TOTALS})
"""

AD_CORRECTIONS_MERGE = f"""
SELECT date, campaign_id, device, {_CLICKS}, {_COST}, NULL::BIGINT AS correction_id
FROM ad_stats s
ANTI JOIN ad_corrections c
  ON c.date = s.date AND c.campaign_id = s.campaign_id AND c.device IS NOT DISTINCT FROM s.device
GROUP BY ALL
UNION ALL
SELECT date, campaign_id, device, clicks, cost, correction_id FROM ad_corrections
QUALIFY NOT withdrawn AND 1 = row_number() OVER (
  PARTITION BY date, campaign_id, device ORDER BY issued_at DESC, correction_id DESC)
"""

AD_CORRECTION_IMPACT = f"""
WITH sides AS (
  SELECT date, campaign_id, device, 'before' AS side, -clicks AS clicks, -cost AS cost FROM ad_stats
  UNION ALL
  SELECT date, campaign_id, device, 'after', total_clicks, total_cost FROM ({AD_CORRECTIONS_MERGE})
  UNION ALL
  SELECT date, campaign_id, device, 'corrected', 0, 0 FROM ad_corrections),
figures AS (
  SELECT date, campaign_id, device, bool_or(side = 'before') AS was_there,
         bool_or(side = 'after') AS is_there, sum(clicks) AS clicks, sum(cost) AS cost
  FROM sides GROUP BY ALL HAVING bool_or(side = 'corrected'))
SELECT {_MONTH}, campaign_id, count(*) FILTER (was_there AND is_there) AS updated_figures,
       count(*) FILTER (is_there AND NOT was_there) AS inserted_figures,
       count(*) FILTER (was_there AND NOT is_there) AS deleted_figures,
       sum(clicks)::BIGINT AS click_change, sum(cost)::DECIMAL(28, 2) AS cost_change
FROM figures GROUP BY ALL
"""

AD_INCREMENTAL_REFRESH = f"""
SELECT {_MONTH}, campaign_id, {_CLICKS}, {_COST},
       bool_or(loaded_at >= TIMESTAMPTZ '2024-08-15 00:00:00+00') AS refreshed
FROM ad_stats GROUP BY ALL
"""

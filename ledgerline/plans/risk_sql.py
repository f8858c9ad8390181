"""The shipment risk reports stated in plain SQL (DuckDB dialect).

Each constant computes one report of ``ledgerline.plans.risk`` from the raw
``shipments`` table, written from the report's definition rather than from the
Spark plan (quadratic self-joins and single windows are fine here), so the tests
can hold the two against each other.
"""

_S = "WITH s AS (SELECT DISTINCT * FROM shipments)\n"
_ORDER = "date ASC NULLS FIRST, shipment_id ASC"
_US_WEEK = "CAST((dayofyear({d}) + dayofweek(date_trunc('year', {d})) - 1) // 7 + 1 AS INTEGER)"

DIMENSION_VALUES = """
WITH v AS (
  SELECT 'weather_condition' AS dimension, weather_condition AS value FROM shipments
  UNION ALL SELECT 'transport_mode', transport_mode FROM shipments
  UNION ALL SELECT 'origin_port', origin_port FROM shipments
  UNION ALL SELECT 'destination_port', destination_port FROM shipments
  UNION ALL SELECT 'product_category', product_category FROM shipments)
SELECT dimension, min(value) AS value FROM v GROUP BY dimension, lower(rtrim(value))
"""

MEASURE_RANGES = """
SELECT round(min(distance_km), 2) AS min_distance_km, round(max(distance_km), 2) AS max_distance_km,
       round(min(fuel_price_index), 2) AS min_fuel_price_index, round(max(fuel_price_index), 2) AS max_fuel_price_index
FROM shipments
"""

ROLLING_DISRUPTION_RATE = _S + f"""
SELECT * FROM (
  SELECT shipment_id, origin_port, destination_port, date,
         avg(CAST(disruption_occurred AS DOUBLE)) OVER (PARTITION BY origin_port, destination_port
             ORDER BY {_ORDER} ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS rolling_rate
  FROM s) WHERE rolling_rate IS NOT NULL
"""

RUNNING_AT_RISK_WEIGHT = _S + """
SELECT shipment_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, weight_mt,
       sum(weight_mt) OVER (PARTITION BY year(date), month(date) ORDER BY date ASC NULLS FIRST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_weight_mt
FROM s WHERE geopolitical_risk_score > 7
"""

LEAD_TIME_OUTLIERS = _S + """
, q AS (SELECT origin_port, destination_port, transport_mode,
               quantile_cont(lead_time_days, 0.25) AS q1, quantile_cont(lead_time_days, 0.75) AS q3
        FROM s GROUP BY ALL)
SELECT s.shipment_id, s.origin_port, s.destination_port, s.transport_mode, s.lead_time_days, q.q1, q.q3,
       CASE WHEN CAST(s.lead_time_days AS DECIMAL(24,8)) < CAST(q.q1 AS DECIMAL(24,8)) - 1.5 * (CAST(q.q3 AS DECIMAL(24,8)) - CAST(q.q1 AS DECIMAL(24,8)))
              OR CAST(s.lead_time_days AS DECIMAL(24,8)) > CAST(q.q3 AS DECIMAL(24,8)) + 1.5 * (CAST(q.q3 AS DECIMAL(24,8)) - CAST(q.q1 AS DECIMAL(24,8)))
            THEN 1 ELSE 0 END AS is_outlier
FROM s JOIN q ON s.origin_port IS NOT DISTINCT FROM q.origin_port
  AND s.destination_port IS NOT DISTINCT FROM q.destination_port AND s.transport_mode IS NOT DISTINCT FROM q.transport_mode
"""

COMBINED_RISK_RANK = _S + """
SELECT shipment_id, product_category, fuel_price_index * geopolitical_risk_score AS combined_risk,
       CAST(rank() OVER (PARTITION BY product_category
            ORDER BY fuel_price_index * geopolitical_risk_score ASC NULLS FIRST) AS INTEGER) AS combined_rank
FROM s
"""

FIRST_DISRUPTION_PER_MONTH = _S + f"""
SELECT origin_port, destination_port, year, month, shipment_id, date FROM (
  SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         row_number() OVER (PARTITION BY origin_port, destination_port, year(date), month(date) ORDER BY {_ORDER}) AS r
  FROM s WHERE disruption_occurred = 1) WHERE r = 1
"""

MONTH_END_SHIPMENT = _S + """
SELECT origin_port, destination_port, year, month, shipment_id, date, lead_time_days, disruption_occurred FROM (
  SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         row_number() OVER (PARTITION BY origin_port, destination_port, year(date), month(date)
                            ORDER BY date DESC NULLS LAST, shipment_id DESC) AS r
  FROM s) WHERE r = 1
"""

LANE_MONTH_OVER_MONTH = _S + """
, m AS (SELECT origin_port, destination_port, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
               avg(CAST(disruption_occurred AS DOUBLE)) AS disruption_rate FROM s GROUP BY ALL)
SELECT *, CASE WHEN prev_rate <> 0 THEN (disruption_rate - prev_rate) / prev_rate * 100 END AS pct_change FROM (
  SELECT *, lag(disruption_rate) OVER (PARTITION BY origin_port, destination_port
            ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) AS prev_rate FROM m)
"""

DISRUPTION_STREAKS = _S + f"""
, o AS (SELECT *, row_number() OVER w AS pos,
               sum(CASE WHEN disruption_occurred = 1 THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS fr
        FROM s WINDOW w AS (PARTITION BY origin_port, destination_port ORDER BY {_ORDER}))
SELECT origin_port, destination_port, arg_min(shipment_id, pos) AS first_shipment_id,
       arg_max(shipment_id, pos) AS last_shipment_id, count(*) AS streak_length
FROM o WHERE disruption_occurred = 1 GROUP BY origin_port, destination_port, pos - fr
"""

WEATHER_PIVOT = _S + """
SELECT transport_mode,
  coalesce(sum(CASE WHEN lower(rtrim(weather_condition)) = 'clear' THEN disruption_occurred END), 0) AS clear,
  coalesce(sum(CASE WHEN lower(rtrim(weather_condition)) = 'storm' THEN disruption_occurred END), 0) AS storm,
  coalesce(sum(CASE WHEN lower(rtrim(weather_condition)) = 'rain' THEN disruption_occurred END), 0) AS rain,
  coalesce(sum(CASE WHEN lower(rtrim(weather_condition)) = 'fog' THEN disruption_occurred END), 0) AS fog,
  coalesce(sum(CASE WHEN lower(rtrim(weather_condition)) = 'hurricane' THEN disruption_occurred END), 0) AS hurricane
FROM s GROUP BY transport_mode
"""

MOST_RELIABLE_PER_LANE = _S + """
SELECT origin_port, destination_port, CAST(r AS INTEGER) AS reliability_rank, shipment_id, carrier_reliability_score FROM (
  SELECT *, row_number() OVER (PARTITION BY origin_port, destination_port
            ORDER BY carrier_reliability_score DESC NULLS LAST, shipment_id) AS r FROM s) WHERE r <= 3
"""

RUNNING_MEDIAN_LEAD_TIME = _S + f"""
SELECT shipment_id, transport_mode, date, lead_time_days,
       median(lead_time_days) OVER (PARTITION BY transport_mode ORDER BY {_ORDER}
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_median
FROM s
"""

DISTANCE_SINCE_DISRUPTION = _S + f"""
, g AS (SELECT *, sum(CASE WHEN disruption_occurred = 1 THEN 1 ELSE 0 END)
                  OVER (ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS disruption_group FROM s)
SELECT shipment_id, date, carrier_reliability_score, disruption_occurred, CAST(disruption_group AS BIGINT) AS disruption_group,
       sum(distance_km) OVER (PARTITION BY carrier_reliability_score, disruption_group ORDER BY {_ORDER}
           ROWS UNBOUNDED PRECEDING) AS cumulative_distance
FROM g
"""

YEAR_OVER_YEAR_RATE = _S + """
, m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
               avg(CAST(disruption_occurred AS DOUBLE)) AS disruption_rate FROM s GROUP BY ALL)
SELECT *, disruption_rate - prev_year_rate AS yoy_change FROM (
  SELECT *, lag(disruption_rate, 12) OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) AS prev_year_rate FROM m)
"""

WEIGHTED_RISK_SCORE = _S + """
, b AS (SELECT min(fuel_price_index) AS f0, max(fuel_price_index) AS f1, min(geopolitical_risk_score) AS g0,
               max(geopolitical_risk_score) AS g1, min(lead_time_days) AS l0, max(lead_time_days) AS l1 FROM s)
SELECT shipment_id,
  0.25 * (fuel_price_index - f0) / nullif(f1 - f0, 0) + 0.35 * (geopolitical_risk_score - g0) / nullif(g1 - g0, 0)
  + 0.2 * (1 - carrier_reliability_score)
  + 0.1 * CASE WHEN lower(rtrim(weather_condition)) = 'hurricane' THEN 1 ELSE 0 END
  + 0.1 * (lead_time_days - l0) / nullif(l1 - l0, 0) AS weighted_risk_score
FROM s, b
"""

INDIRECT_ROUTES = """
WITH e AS (SELECT DISTINCT origin_port, destination_port FROM shipments)
SELECT origin_port, destination_port FROM e
UNION
SELECT a.origin_port, b.destination_port FROM e a JOIN e b ON a.destination_port = b.origin_port
"""

LANE_MISSING_DATES = """
WITH d AS (SELECT DISTINCT origin_port, destination_port, date FROM shipments WHERE date IS NOT NULL),
n AS (SELECT *, lead(date) OVER (PARTITION BY origin_port, destination_port ORDER BY date) AS nxt FROM d)
SELECT origin_port, destination_port, CAST(date + CAST(k AS INTEGER) AS DATE) AS missing_date
FROM n, range(1, 101) t(k)
WHERE nxt IS NOT NULL AND k < date_diff('day', date, nxt)
"""

MODAL_TRANSPORT = _S + """
SELECT product_category, transport_mode, shipments FROM (
  SELECT product_category, transport_mode, count(*) AS shipments,
         row_number() OVER (PARTITION BY product_category ORDER BY count(*) DESC, transport_mode) AS r
  FROM s GROUP BY product_category, transport_mode) WHERE r = 1
"""

ABOVE_WEEKLY_AVERAGE = _S + f"""
, w AS (SELECT *, {_US_WEEK.format(d='date')} AS week FROM s)
SELECT shipment_id, origin_port, destination_port, week, lead_time_days, weekly_avg_lead_time,
       CASE WHEN lead_time_days - weekly_avg_lead_time > 1e-9 THEN 1 ELSE 0 END AS above_weekly_avg FROM (
  SELECT *, avg(lead_time_days) OVER (PARTITION BY origin_port, destination_port, week) AS weekly_avg_lead_time FROM w)
"""

PAIRED_DISRUPTIONS = _S + """
, d AS (SELECT * FROM s WHERE disruption_occurred = 1)
SELECT a.shipment_id AS first_shipment_id, b.shipment_id AS second_shipment_id, a.date, a.origin_port
FROM d a JOIN d b ON a.date = b.date AND a.origin_port = b.origin_port AND a.shipment_id < b.shipment_id
"""

MONTHLY_DISRUPTIONS_LONG = _S + """
SELECT product_category, strftime(date, '%Y-%m') AS year_month, CAST(sum(disruption_occurred) AS BIGINT) AS disruptions
FROM s WHERE date IS NOT NULL GROUP BY ALL
"""

LEAD_FUEL_CORRELATION = _S + """
, m AS (SELECT DISTINCT transport_mode FROM s),
c AS (SELECT transport_mode,
             CASE WHEN stddev_pop(lead_time_days) > 0 AND stddev_pop(fuel_price_index) > 0
                  THEN covar_pop(lead_time_days, fuel_price_index) / (stddev_pop(lead_time_days) * stddev_pop(fuel_price_index))
             END AS r
      FROM s WHERE lead_time_days IS NOT NULL AND fuel_price_index IS NOT NULL GROUP BY ALL)
SELECT m.transport_mode, CASE WHEN c.r IS NOT NULL THEN greatest(-1.0, least(1.0, c.r)) END AS lead_fuel_correlation
FROM m LEFT JOIN c ON m.transport_mode IS NOT DISTINCT FROM c.transport_mode
"""

BUSIEST_LANES = _S + """
, c AS (SELECT origin_port, destination_port, count(*) AS shipments FROM s GROUP BY ALL),
p AS (SELECT quantile_cont(shipments, 0.9) AS p90 FROM c)
SELECT origin_port, destination_port, shipments, CAST(p90 AS DOUBLE) AS p90 FROM c, p WHERE shipments > p90
"""

WEIGHT_MOVING_AVERAGE = _S + f"""
SELECT shipment_id, product_category, date, weight_mt,
       avg(weight_mt) OVER (PARTITION BY product_category ORDER BY {_ORDER} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7_weight
FROM s
"""

WORST_LANES = _S + """
SELECT origin_port, destination_port, avg(CAST(disruption_occurred AS DOUBLE)) AS disruption_rate, count(*) AS total_shipments
FROM s GROUP BY ALL HAVING count(*) >= 10 AND avg(disruption_occurred) IS NOT NULL
ORDER BY disruption_rate DESC, origin_port ASC NULLS FIRST, destination_port ASC NULLS FIRST LIMIT 5
"""

LEAD_TIME_DELTA = _S + f"""
SELECT shipment_id, date, destination_port, origin_port, disruption_occurred,
       lead_time_days - lag(lead_time_days) OVER (PARTITION BY origin_port, destination_port ORDER BY {_ORDER}) AS lead_time_change
FROM s
"""

LANE_DEVIATION = _S + """
SELECT shipment_id, date, destination_port, origin_port, disruption_occurred, lead_time_days, lane_avg_lead_time,
       lead_time_days - lane_avg_lead_time AS deviation FROM (
  SELECT *, avg(lead_time_days) OVER (PARTITION BY origin_port, destination_port) AS lane_avg_lead_time FROM s)
"""

STORM_TO_HURRICANE_RATIO = _S + """
SELECT CAST(count(*) FILTER (WHERE disruption_occurred = 0 AND lower(rtrim(weather_condition)) = 'storm') AS DOUBLE)
       / nullif(count(*) FILTER (WHERE lower(rtrim(weather_condition)) = 'hurricane'), 0) AS storm_to_hurricane_ratio
FROM s WHERE fuel_price_index > 3
"""

WEEKLY_DISRUPTION_SPAN = f"""
SELECT origin_port, destination_port, CAST(year(date) AS INTEGER) AS year, {_US_WEEK.format(d='date')} AS week,
       min(date) AS first_disruption, max(date) AS last_disruption
FROM shipments WHERE disruption_occurred = 1 AND date IS NOT NULL GROUP BY ALL
"""

REACHABLE_PORTS = """
WITH RECURSIVE e AS (SELECT DISTINCT origin_port AS a, destination_port AS b FROM shipments
                     WHERE origin_port IS NOT NULL AND destination_port IS NOT NULL),
n AS (SELECT count(*) AS ports FROM (SELECT a FROM e UNION SELECT b FROM e)),
r(a, c, h) AS (
  SELECT a, b, 1 FROM e
  UNION
  SELECT r.a, e.b, r.h + 1 FROM r JOIN e ON r.c = e.a, n WHERE r.h < n.ports)
SELECT a AS origin_port, c AS destination_port, CAST(min(h) AS INTEGER) AS min_hops FROM r GROUP BY ALL
"""

VALIDATION_COUNTS = """
WITH d AS (SELECT DISTINCT * FROM shipments),
r AS (SELECT *, count(*) OVER (PARTITION BY shipment_id) AS n FROM d),
f AS (SELECT
  shipment_id IS NULL AS null_key, date IS NULL AS null_date,
  origin_port IS NULL OR destination_port IS NULL AS null_port,
  weather_condition IS NOT NULL AND lower(trim(weather_condition)) NOT IN ('clear', 'storm', 'rain', 'fog', 'hurricane') AS bad_weather,
  disruption_occurred IS NOT NULL AND disruption_occurred NOT IN (0, 1) AS bad_flag,
  coalesce(carrier_reliability_score < 0 OR carrier_reliability_score > 1, false) AS bad_reliability,
  coalesce(distance_km < 0, false) OR coalesce(weight_mt < 0, false) OR coalesce(lead_time_days < 0, false) AS negative_measure,
  shipment_id IS NOT NULL AND n > 1 AS repeated_id FROM r)
SELECT 'null_key' AS rule, count(*) FILTER (WHERE null_key) AS violating_rows FROM f
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE null_date) FROM f
UNION ALL SELECT 'null_port', count(*) FILTER (WHERE null_port) FROM f
UNION ALL SELECT 'bad_weather', count(*) FILTER (WHERE bad_weather) FROM f
UNION ALL SELECT 'bad_flag', count(*) FILTER (WHERE bad_flag) FROM f
UNION ALL SELECT 'bad_reliability', count(*) FILTER (WHERE bad_reliability) FROM f
UNION ALL SELECT 'negative_measure', count(*) FILTER (WHERE negative_measure) FROM f
UNION ALL SELECT 'repeated_id', count(*) FILTER (WHERE repeated_id) FROM f
UNION ALL SELECT 'repeated_copies', (SELECT count(*) FROM shipments) - (SELECT count(*) FROM d)
UNION ALL SELECT 'clean', count(*) FILTER (WHERE NOT (null_key OR null_date OR null_port OR bad_weather OR bad_flag
  OR bad_reliability OR negative_measure OR repeated_id)) FROM f
"""

LANE_RATES = """
WITH d AS (SELECT DISTINCT ON (shipment_id) * FROM shipments)
SELECT origin_port, destination_port, count(*) AS shipments, count(*) FILTER (WHERE disruption_occurred = 1) AS disrupted,
       CAST(count(*) FILTER (WHERE disruption_occurred = 1) AS DOUBLE) / nullif(count(disruption_occurred), 0) AS disruption_rate
FROM d GROUP BY ALL
"""

SINCE_PREVIOUS_DISRUPTION = """
WITH s AS (SELECT DISTINCT * FROM shipments),
r AS (
  SELECT *, row_number() OVER w AS pos, sum(distance_km) OVER w AS run,
         coalesce(sum(CASE WHEN disruption_occurred = 1 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stretch
  FROM s WINDOW w AS (PARTITION BY origin_port, destination_port ORDER BY date NULLS FIRST, shipment_id)
),
d AS (SELECT *, lag(pos) OVER w AS prev_pos, lag(date) OVER w AS prev_date FROM r WHERE disruption_occurred = 1
      WINDOW w AS (PARTITION BY origin_port, destination_port ORDER BY pos)),
t AS (SELECT origin_port, destination_port, stretch, sum(distance_km) AS distance FROM r GROUP BY ALL)
SELECT d.origin_port, d.destination_port, shipment_id, date_diff('day', prev_date, date)::INT AS days_between,
       pos - prev_pos - 1 AS shipments_between, t.distance AS distance_between
FROM d JOIN t ON d.stretch = t.stretch AND d.origin_port IS NOT DISTINCT FROM t.origin_port
  AND d.destination_port IS NOT DISTINCT FROM t.destination_port
WHERE prev_pos IS NOT NULL
"""

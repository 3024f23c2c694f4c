"""The same results written as DuckDB SQL over the landed tables.

Each constant is one query over views named after the landed tables
(``dump_statements``, ``equipment_sensors``, ``weather_payloads``, ``mines``,
``metric_loads``).  They restate what the Spark jobs compute in a second
engine, so tests can compare the two row for row.
"""

from __future__ import annotations

# Production tuples of the inserts into production_logs, one row per tuple.
PRODUCTION_TUPLES_CTE = r"""
stmts AS (
  SELECT DISTINCT file_name, exported_at, stmt_no, statement FROM dump_statements
),
ins AS (
  SELECT file_name, exported_at, stmt_no,
         regexp_extract(statement,
           '(?s)^\s*(?i:insert)\s+(?i:into)\s+`?([A-Za-z0-9_$]+)`?\s*(\([^)]*\))?\s*(?i:values)\s*(.*)$',
           ['tbl', 'cols', 'body']) AS m
  FROM stmts
  WHERE NOT regexp_matches(statement, '(?s)^\s*(--|/\*)')
),
prod AS (
  SELECT file_name, exported_at, stmt_no,
         CASE WHEN m.cols = '' THEN ['date', 'mine_id', 'shift', 'tons_extracted', 'quality_grade']
              ELSE string_split(lower(regexp_replace(m.cols, '[`\s()]', '', 'g')), ',') END AS cols,
         regexp_extract_all(m.body, '\(([^()]*)\)', 1) AS tuples
  FROM ins WHERE m.tbl = 'production_logs'
),
tup AS (
  SELECT file_name, exported_at, stmt_no, cols,
         list_transform(regexp_extract_all(t, '''(?:[^'']|'''')*''|[^,\s][^,]*'),
           lambda x: CASE WHEN upper(trim(x, E' \t\r\n')) = 'NULL' THEN NULL
                     WHEN starts_with(trim(x, E' \t\r\n'), '''') THEN
                       replace(trim(x, E' \t\r\n')[2:-2], '''''', '''')
                     ELSE trim(x, E' \t\r\n') END) AS vals
  FROM prod, unnest(tuples) AS u(t)
),
tuples AS (
  SELECT file_name, exported_at, stmt_no,
         CAST(vals[list_position(cols, 'date')] AS DATE) AS date,
         CAST(vals[list_position(cols, 'mine_id')] AS BIGINT) AS mine_id,
         vals[list_position(cols, 'shift')] AS shift,
         CAST(vals[list_position(cols, 'tons_extracted')] AS DECIMAL(10,2)) AS tons_extracted,
         CAST(vals[list_position(cols, 'quality_grade')] AS DECIMAL(3,1)) AS quality_grade
  FROM tup
)"""

CURRENT_PRODUCTION_CTE = PRODUCTION_TUPLES_CTE + r""",
ranked AS (
  SELECT *, upper(substr(trim(shift), 1, 1)) || lower(substr(trim(shift), 2)) AS nshift,
         row_number() OVER (PARTITION BY date, mine_id,
                              upper(substr(trim(shift), 1, 1)) || lower(substr(trim(shift), 2))
                            ORDER BY exported_at DESC, file_name DESC) AS rn
  FROM tuples
),
current_production AS (
  SELECT date, mine_id, nshift AS shift, tons_extracted, quality_grade, file_name, exported_at
  FROM ranked WHERE rn = 1
),
clean AS (
  SELECT date, mine_id, shift, tons_extracted,
         CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END AS tons_clamped, quality_grade
  FROM current_production
),
daily AS (
  SELECT date, mine_id, CAST(coalesce(sum(tons_clamped), 0) AS DOUBLE) AS total_production_daily,
         count(*) AS shifts,
         CAST(sum(quality_grade) AS DOUBLE) / nullif(count(quality_grade), 0) AS average_quality_grade
  FROM clean GROUP BY date, mine_id
)"""

SENSOR_ROWS_CTE = r"""
landed AS (SELECT DISTINCT * FROM equipment_sensors),
parsed AS (
  SELECT source_file, line_no, CAST(received_at AS TIMESTAMP) AS received_at,
         regexp_extract(trim(timestamp),
           '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|\+\d{2}:\d{2})?$',
           ['d', 't']) AS m,
         equipment_id, status, TRY_CAST(trim(fuel_consumption) AS DECIMAL(18,4)) AS fuel_consumption
  FROM landed
),
sensor_rows AS (
  SELECT source_file, line_no, received_at,
         TRY_CAST(m.d || ' ' || m.t AS TIMESTAMP) AS reading_ts,
         CAST(TRY_CAST(m.d || ' ' || m.t AS TIMESTAMP) AS DATE) AS reading_date,
         equipment_id, status, fuel_consumption
  FROM parsed WHERE m.d <> '' AND TRY_CAST(m.d || ' ' || m.t AS TIMESTAMP) IS NOT NULL
),
machine_day AS (
  SELECT reading_date AS date, equipment_id, count(*) AS readings,
         count(*) FILTER (WHERE status = 'active') AS active_readings,
         CAST(coalesce(sum(fuel_consumption), 0) AS DECIMAL(28,4)) AS fuel_total
  FROM sensor_rows WHERE equipment_id IS NOT NULL GROUP BY 1, 2
),
fleet AS (
  SELECT date, count(*) AS machines, sum(readings) AS readings, sum(active_readings) AS active_readings,
         sum(active_readings) * 100.0 / sum(readings) AS equipment_utilization,
         CAST(sum(fuel_total) AS DECIMAL(28,4)) AS fuel_total
  FROM machine_day GROUP BY date
)"""

WEATHER_CTE = r"""
payloads AS (SELECT DISTINCT * FROM weather_payloads),
valid AS (
  SELECT payload_id, fetched_at,
         CASE WHEN http_status = 200 AND json_valid(body) AND starts_with(ltrim(body), '{')
              THEN body END AS b
  FROM payloads
),
usable AS (
  SELECT payload_id, fetched_at,
         CAST(json_extract(b, '$.daily.time') AS VARCHAR[]) AS times,
         CAST(json_extract(b, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS temps,
         CAST(json_extract(b, '$.daily.precipitation_sum') AS DOUBLE[]) AS precs
  FROM valid WHERE b IS NOT NULL
),
ok AS (
  SELECT * FROM usable
  WHERE times IS NOT NULL AND temps IS NOT NULL AND precs IS NOT NULL
    AND len(times) = len(temps) AND len(times) = len(precs)
),
flat AS (
  SELECT payload_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
         CASE WHEN regexp_matches(times[i], '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(times[i] AS DATE) END AS date,
         temps[i] AS temperature_2m_mean, precs[i] AS precipitation_sum
  FROM ok, range(1, len(times) + 1) AS r(i)
),
flat_ok AS (SELECT * FROM flat WHERE date IS NOT NULL),
weather AS (
  SELECT date, temperature_2m_mean, precipitation_sum FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM flat_ok) WHERE rn = 1
)"""

SQL_DUMP_INGEST = "WITH " + PRODUCTION_TUPLES_CTE + """
SELECT file_name, CAST(exported_at AS TIMESTAMP) AS exported_at, stmt_no, date, mine_id, shift,
       tons_extracted, quality_grade FROM tuples"""

PRODUCTION_UPSERT = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT date, mine_id, shift, tons_extracted, quality_grade, file_name,
       CAST(exported_at AS TIMESTAMP) AS exported_at FROM current_production"""

CLEAN_PRODUCTION = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT date, mine_id, shift, tons_extracted, CAST(tons_clamped AS DECIMAL(10,2)) AS tons_clamped,
       quality_grade FROM clean"""

DAILY_PRODUCTION = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT date, mine_id, total_production_daily, shifts FROM daily"""

DAILY_QUALITY = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT date, mine_id, average_quality_grade FROM daily"""

DAILY_PRODUCTION_QUALITY = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT date, mine_id, total_production_daily, average_quality_grade FROM daily"""

SENSOR_CSV_INGEST = "WITH " + SENSOR_ROWS_CTE + """
SELECT * FROM sensor_rows"""

EQUIPMENT_UTILIZATION = "WITH " + SENSOR_ROWS_CTE + """
SELECT date, equipment_id, readings, active_readings,
       active_readings * 100.0 / readings AS equipment_utilization FROM machine_day"""

EQUIPMENT_FUEL = "WITH " + SENSOR_ROWS_CTE + """
SELECT date, equipment_id, fuel_total FROM machine_day"""

FLEET_DAILY_UTILIZATION = "WITH " + SENSOR_ROWS_CTE + """
SELECT * FROM fleet"""

WEATHER_PAYLOAD_FLATTEN = "WITH " + WEATHER_CTE + """
SELECT payload_id, fetched_at, date, temperature_2m_mean, precipitation_sum FROM flat_ok"""

WEATHER_DAILY = "WITH " + WEATHER_CTE + """
SELECT * FROM weather"""

RAINFALL_BY_DATE = "WITH " + CURRENT_PRODUCTION_CTE + "," + WEATHER_CTE + """
SELECT d.date, d.mine_id, coalesce(w.precipitation_sum, 0.0) AS rainfall_mm
FROM daily d LEFT JOIN weather w USING (date)"""

ROLLING_PRODUCTION_MINE = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT date, mine_id, total_production_daily,
       avg(total_production_daily) OVER (PARTITION BY mine_id ORDER BY date
                                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean_3
FROM daily"""

_IMPACT = """
impact AS (
  SELECT d.date, d.mine_id, coalesce(w.precipitation_sum, 0.0) AS rainfall_mm,
         CASE WHEN coalesce(w.precipitation_sum, 0.0) > 0 THEN d.total_production_daily -
           avg(d.total_production_daily) OVER (PARTITION BY d.mine_id ORDER BY d.date
                                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         ELSE 0.0 END AS weather_impact
  FROM daily d LEFT JOIN weather w USING (date)
)"""

WEATHER_IMPACT_MINE = "WITH " + CURRENT_PRODUCTION_CTE + "," + WEATHER_CTE + "," + _IMPACT + """
SELECT * FROM impact"""

FUEL_EFFICIENCY_PAIRS = "WITH " + CURRENT_PRODUCTION_CTE + "," + SENSOR_ROWS_CTE + """
SELECT m.date, m.equipment_id, d.mine_id,
       CASE WHEN d.total_production_daily > 0
            THEN CAST(m.fuel_total AS DOUBLE) / d.total_production_daily END AS fuel_efficiency
FROM machine_day m JOIN daily d USING (date)"""

FUEL_EFFICIENCY_FLEET = "WITH " + CURRENT_PRODUCTION_CTE + "," + SENSOR_ROWS_CTE + """
SELECT f.date, f.fuel_total, t.tons_total,
       CASE WHEN t.tons_total > 0 THEN CAST(f.fuel_total AS DOUBLE) / t.tons_total END AS fuel_efficiency
FROM fleet f JOIN (SELECT date, sum(total_production_daily) AS tons_total FROM daily GROUP BY date) t
USING (date)"""

DAILY_METRICS = ("WITH " + CURRENT_PRODUCTION_CTE + "," + SENSOR_ROWS_CTE + "," + WEATHER_CTE
                 + "," + _IMPACT + """
SELECT d.date, d.mine_id, d.total_production_daily, d.average_quality_grade,
       f.equipment_utilization,
       CASE WHEN t.tons_total > 0 THEN CAST(f.fuel_total AS DOUBLE) / t.tons_total END AS fuel_efficiency,
       i.rainfall_mm, i.weather_impact
FROM daily d
JOIN impact i USING (date, mine_id)
LEFT JOIN fleet f USING (date)
LEFT JOIN (SELECT date, sum(total_production_daily) AS tons_total FROM daily GROUP BY date) t USING (date)""")

DAILY_METRICS_DETAIL = ("WITH " + CURRENT_PRODUCTION_CTE + "," + SENSOR_ROWS_CTE + "," + WEATHER_CTE
                        + """,
pairs AS (
  SELECT m.date, CASE WHEN d.total_production_daily > 0
                      THEN CAST(m.fuel_total AS DOUBLE) / d.total_production_daily END AS fuel_efficiency
  FROM machine_day m JOIN daily d USING (date)
),
util AS (SELECT date, equipment_id, active_readings * 100.0 / readings AS equipment_utilization
         FROM machine_day),
fanned AS (
  SELECT d.date, d.mine_id, d.total_production_daily, d.average_quality_grade,
         u.equipment_id, u.equipment_utilization, p.fuel_efficiency,
         coalesce(CASE WHEN d.date >= DATE '2025-05-12' THEN w.precipitation_sum END, 0.0) AS rainfall_mm
  FROM daily d
  LEFT JOIN util u ON u.date = d.date
  LEFT JOIN pairs p ON p.date = d.date AND u.equipment_id IS NOT NULL
  LEFT JOIN weather w ON w.date = d.date
)
SELECT date, mine_id, total_production_daily, average_quality_grade, equipment_id,
       equipment_utilization, fuel_efficiency, rainfall_mm,
       CASE WHEN rainfall_mm > 0 THEN total_production_daily - avg(total_production_daily) OVER (
         ORDER BY date, mine_id, equipment_id NULLS LAST, fuel_efficiency NULLS LAST
         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) ELSE 0.0 END AS weather_impact
FROM fanned""")

MONTHLY_PRODUCTION_BY_MINE = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT d.mine_id, d.month, d.total_tons, d.days, d.total_tons / d.days AS avg_daily_tons, g.avg_grade
FROM (SELECT mine_id, strftime(date, '%Y-%m') AS month, sum(total_production_daily) AS total_tons,
             count(*) AS days FROM daily GROUP BY 1, 2) d
LEFT JOIN (SELECT mine_id, strftime(date, '%Y-%m') AS month,
                  CAST(sum(quality_grade) AS DOUBLE) / nullif(count(quality_grade), 0) AS avg_grade
           FROM clean GROUP BY 1, 2) g USING (mine_id, month)"""

PRODUCTION_ROLLUP_CUBE = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT CAST(CASE grouping(month, mine_id, shift) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       month, mine_id, shift, CAST(coalesce(sum(tons_clamped), 0) AS DECIMAL(20,2)) AS tons,
       count(*) AS shifts
FROM (SELECT strftime(date, '%Y-%m') AS month, * EXCLUDE (date) FROM clean)
GROUP BY ROLLUP (month, mine_id, shift)"""

MINE_DAILY_RANK = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT date, mine_id, total_production_daily,
       CAST(rank() OVER (PARTITION BY date ORDER BY total_production_daily DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY date) AS mines_that_day
FROM daily"""

CUMULATIVE_PRODUCTION_YTD = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT date, mine_id, total_production_daily,
       sum(total_production_daily) OVER (PARTITION BY mine_id, year(date) ORDER BY date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_tons
FROM daily"""

NEGATIVE_TONNAGE_REPORT = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT mine_id, strftime(date, '%Y-%m') AS month, count(*) AS shift_rows,
       count(*) FILTER (WHERE tons_extracted < 0) AS negative_rows,
       count(*) FILTER (WHERE tons_extracted = 0) AS zero_rows,
       count(*) FILTER (WHERE tons_extracted IS NULL) AS null_rows,
       CAST(coalesce(sum(-tons_extracted) FILTER (WHERE tons_extracted < 0), 0) AS DECIMAL(20,2))
         AS removed_tons
FROM current_production GROUP BY 1, 2"""

TOP_FUEL_EQUIPMENT = "WITH " + SENSOR_ROWS_CTE + """
SELECT date, CAST(rank AS INTEGER) AS rank, equipment_id, fuel_total FROM (
  SELECT date, equipment_id, fuel_total,
         row_number() OVER (PARTITION BY date ORDER BY fuel_total DESC, equipment_id) AS rank
  FROM machine_day) WHERE rank <= 3"""

LATE_SENSOR_READINGS = "WITH " + SENSOR_ROWS_CTE + """
SELECT reading_date AS date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reading_ts) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reading_ts) > 86400000000) AS very_late_rows,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(reading_ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM sensor_rows GROUP BY 1"""

SENSOR_DEDUP = "WITH " + SENSOR_ROWS_CTE + """
SELECT equipment_id, reading_ts, CAST(reading_ts AS DATE) AS reading_date, status, fuel_consumption,
       min(received_at) AS first_received_at, count(*) AS copies
FROM sensor_rows GROUP BY equipment_id, reading_ts, status, fuel_consumption"""

EQUIPMENT_STATUS_RUNS = "WITH " + SENSOR_ROWS_CTE + """,
d AS (SELECT DISTINCT equipment_id, reading_ts, status, fuel_consumption FROM sensor_rows
      WHERE equipment_id IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS rn,
             CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status AND row_number() OVER w > 1
                  THEN 0 ELSE 1 END AS chg
      FROM d WINDOW w AS (PARTITION BY equipment_id
                          ORDER BY reading_ts, status NULLS FIRST, fuel_consumption NULLS FIRST)),
g AS (SELECT *, sum(chg) OVER (PARTITION BY equipment_id ORDER BY rn) AS grp FROM o)
SELECT equipment_id, any_value(status) AS status, min(reading_ts) AS run_start,
       max(reading_ts) AS run_end, count(*) AS readings
FROM g GROUP BY equipment_id, grp"""

_NORMALISED_TUPLES = """,
ntuples AS (
  SELECT DISTINCT file_name, exported_at, date, mine_id,
         upper(substr(trim(shift), 1, 1)) || lower(substr(trim(shift), 2)) AS shift,
         tons_extracted, quality_grade
  FROM tuples
)"""

DUMP_STATEMENT_AUDIT = r"""
WITH stmts AS (
  SELECT file_name, stmt_no, any_value(statement) AS statement, count(*) AS copies
  FROM dump_statements GROUP BY file_name, stmt_no
),
k AS (
  SELECT file_name, copies,
    CASE
      WHEN regexp_matches(statement, '(?s)^\s*(--|/\*)') THEN 'comment'
      WHEN regexp_extract(statement,
             '(?s)^\s*(?i:insert)\s+(?i:into)\s+`?([A-Za-z0-9_$]+)`?\s*(\([^)]*\))?\s*(?i:values)\s*(.*)$', 1)
           = 'production_logs' THEN 'production_insert'
      WHEN regexp_matches(statement, '(?s)^\s*(?i:insert)\s') THEN 'other_insert'
      ELSE 'other' END AS kind,
    len(regexp_extract_all(regexp_extract(statement,
             '(?s)^\s*(?i:insert)\s+(?i:into)\s+`?([A-Za-z0-9_$]+)`?\s*(\([^)]*\))?\s*(?i:values)\s*(.*)$', 3),
             '\(([^()]*)\)', 1)) AS n
  FROM stmts
)
SELECT file_name, kind, count(*) AS statements,
       CAST(sum(CASE WHEN kind = 'production_insert' THEN n ELSE 0 END) AS BIGINT) AS tuples,
       any_value(lt) AS landed_twice
FROM (SELECT *, bool_or(copies > 1) OVER (PARTITION BY file_name) AS lt FROM k)
GROUP BY file_name, kind"""

PRODUCTION_CORRECTIONS = "WITH " + PRODUCTION_TUPLES_CTE + _NORMALISED_TUPLES + """,
o AS (
  SELECT *, lag(tons_extracted) OVER w AS old_tons, lag(quality_grade) OVER w AS old_grade,
         row_number() OVER w AS n
  FROM ntuples WINDOW w AS (PARTITION BY date, mine_id, shift ORDER BY exported_at, file_name)
)
SELECT date, mine_id, shift, file_name, CAST(exported_at AS TIMESTAMP) AS exported_at,
       old_tons, tons_extracted AS new_tons, old_grade, quality_grade AS new_grade
FROM o WHERE n > 1 AND (old_tons IS DISTINCT FROM tons_extracted OR old_grade IS DISTINCT FROM quality_grade)"""

DUPLICATE_PRODUCTION_RECORDS = "WITH " + PRODUCTION_TUPLES_CTE + _NORMALISED_TUPLES + """
SELECT date, mine_id, shift, count(DISTINCT file_name) AS files,
       count(DISTINCT (tons_extracted, quality_grade)) AS value_versions,
       CAST(min(exported_at) AS TIMESTAMP) AS first_exported_at,
       CAST(max(exported_at) AS TIMESTAMP) AS last_exported_at
FROM ntuples GROUP BY date, mine_id, shift HAVING count(DISTINCT file_name) >= 2"""

MISSING_SHIFT_REPORT = "WITH " + CURRENT_PRODUCTION_CTE + """,
periods AS (SELECT mine_id, min(date) AS f, max(date) AS l FROM current_production GROUP BY mine_id),
cal AS (SELECT mine_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM periods),
seen AS (SELECT date, mine_id, bool_or(shift = 'Day') AS d, bool_or(shift = 'Night') AS n
         FROM current_production GROUP BY 1, 2)
SELECT c.date, c.mine_id,
       CASE WHEN NOT coalesce(d, false) AND NOT coalesce(n, false) THEN 'both'
            WHEN NOT coalesce(d, false) THEN 'Day' ELSE 'Night' END AS missing_shift
FROM cal c LEFT JOIN seen s USING (date, mine_id)
WHERE NOT (coalesce(d, false) AND coalesce(n, false))"""

ORPHAN_PRODUCTION_MINES = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT mine_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       CAST(coalesce(sum(tons_clamped), 0) AS DECIMAL(20,2)) AS total_tons
FROM clean WHERE mine_id NOT IN (SELECT mine_id FROM mines) GROUP BY mine_id"""

SHIFT_COMPARISON = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT mine_id, strftime(date, '%Y-%m') AS month,
       count(*) FILTER (WHERE shift = 'Day') AS day_shifts,
       count(*) FILTER (WHERE shift = 'Night') AS night_shifts,
       CAST(CASE WHEN count(*) FILTER (WHERE shift = 'Day') > 0
                 THEN coalesce(sum(tons_clamped) FILTER (WHERE shift = 'Day'), 0) END AS DECIMAL(20,2)) AS day_tons,
       CAST(CASE WHEN count(*) FILTER (WHERE shift = 'Night') > 0
                 THEN coalesce(sum(tons_clamped) FILTER (WHERE shift = 'Night'), 0) END AS DECIMAL(20,2)) AS night_tons,
       avg(CAST(quality_grade AS DOUBLE)) FILTER (WHERE shift = 'Day') AS day_grade,
       avg(CAST(quality_grade AS DOUBLE)) FILTER (WHERE shift = 'Night') AS night_grade
FROM clean GROUP BY 1, 2"""

TONNAGE_WEIGHTED_GRADE = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT mine_id, strftime(date, '%Y-%m') AS month,
       CAST(sum(tons_clamped * quality_grade) FILTER (WHERE quality_grade IS NOT NULL AND tons_clamped > 0) AS DOUBLE)
         / CAST(sum(tons_clamped) FILTER (WHERE quality_grade IS NOT NULL AND tons_clamped > 0) AS DOUBLE)
         AS weighted_grade,
       avg(CAST(quality_grade AS DOUBLE)) AS plain_grade
FROM clean GROUP BY 1, 2"""

PRODUCTION_ZSCORE_ANOMALY = "WITH " + CURRENT_PRODUCTION_CTE + """,
z AS (SELECT date, mine_id, total_production_daily,
             (total_production_daily - avg(total_production_daily) OVER (PARTITION BY mine_id))
               / stddev_pop(total_production_daily) OVER (PARTITION BY mine_id) AS z,
             stddev_pop(total_production_daily) OVER (PARTITION BY mine_id) AS sd
      FROM daily)
SELECT date, mine_id, total_production_daily, z FROM z WHERE sd > 0 AND abs(z) > 3"""

MINE_PRODUCTION_SHARE = "WITH " + CURRENT_PRODUCTION_CTE + """,
m AS (SELECT strftime(date, '%Y-%m') AS month, mine_id, sum(total_production_daily) AS tons
      FROM daily GROUP BY 1, 2)
SELECT month, mine_id, tons,
       CASE WHEN sum(tons) OVER (PARTITION BY month) <> 0 THEN tons / sum(tons) OVER (PARTITION BY month) END AS share
FROM m"""

PRODUCTION_MONTH_OVER_MONTH = "WITH " + CURRENT_PRODUCTION_CTE + """,
m AS (SELECT mine_id, strftime(date, '%Y-%m') AS month, sum(total_production_daily) AS total_tons
      FROM daily GROUP BY 1, 2)
SELECT a.mine_id, a.month, a.total_tons, b.total_tons AS prev_tons,
       CASE WHEN b.total_tons IS NOT NULL AND b.total_tons <> 0
            THEN (a.total_tons - b.total_tons) / b.total_tons * 100.0 END AS change_pct
FROM m a LEFT JOIN m b ON a.mine_id = b.mine_id
  AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

PRODUCTION_BY_MINE_STATUS = "WITH " + CURRENT_PRODUCTION_CTE + """,
reg AS (SELECT mine_id, upper(substr(trim(operational_status), 1, 1)) || lower(substr(trim(operational_status), 2))
               AS st FROM mines)
SELECT CASE WHEN r.mine_id IS NULL THEN 'unregistered' WHEN r.st IS NULL THEN 'unknown' ELSE r.st END
         AS operational_status,
       strftime(d.date, '%Y-%m') AS month, count(DISTINCT d.mine_id) AS mines,
       sum(d.total_production_daily) AS total_tons
FROM daily d LEFT JOIN reg r USING (mine_id) GROUP BY 1, 2"""

RAIN_VS_DRY_PRODUCTION = "WITH " + CURRENT_PRODUCTION_CTE + "," + WEATHER_CTE + """,
j AS (SELECT d.mine_id, d.total_production_daily AS t, coalesce(w.precipitation_sum, 0.0) > 0 AS rainy
      FROM daily d LEFT JOIN weather w USING (date))
SELECT mine_id, count(*) FILTER (WHERE rainy) AS rainy_days, count(*) FILTER (WHERE NOT rainy) AS dry_days,
       avg(t) FILTER (WHERE rainy) AS rainy_mean, avg(t) FILTER (WHERE NOT rainy) AS dry_mean,
       avg(t) FILTER (WHERE rainy) - avg(t) FILTER (WHERE NOT rainy) AS difference
FROM j GROUP BY mine_id"""

RAIN_LAG_PRODUCTION = "WITH " + CURRENT_PRODUCTION_CTE + "," + WEATHER_CTE + """,
j AS (SELECT d.mine_id, d.total_production_daily AS t, coalesce(w.precipitation_sum > 0, false) AS after
      FROM daily d LEFT JOIN weather w ON w.date = d.date - INTERVAL 1 DAY)
SELECT mine_id, count(*) FILTER (WHERE after) AS after_rain_days, count(*) FILTER (WHERE NOT after) AS other_days,
       avg(t) FILTER (WHERE after) AS after_rain_mean, avg(t) FILTER (WHERE NOT after) AS other_mean
FROM j GROUP BY mine_id"""

WEATHER_GAP_DAYS = "WITH " + CURRENT_PRODUCTION_CTE + "," + WEATHER_CTE + """
SELECT d.date, CASE WHEN w.date IS NULL THEN 'no_weather' ELSE 'null_precipitation' END AS reason
FROM (SELECT DISTINCT date FROM current_production) d LEFT JOIN weather w USING (date)
WHERE w.date IS NULL OR w.precipitation_sum IS NULL"""

WEATHER_DAILY_RANGE = "WITH " + CURRENT_PRODUCTION_CTE + "," + WEATHER_CTE + """
SELECT * FROM weather
WHERE date >= DATE '2025-05-12' AND date <= (SELECT max(date) FROM current_production)"""

WEATHER_REVISION_DIFF = "WITH " + WEATHER_CTE + """
SELECT f.date, count(*) AS payloads,
       count(DISTINCT coalesce(CAST(f.precipitation_sum AS VARCHAR), 'null')) AS versions,
       min(f.precipitation_sum) AS min_precip, max(f.precipitation_sum) AS max_precip,
       any_value(w.precipitation_sum) AS final_precip
FROM flat_ok f LEFT JOIN (SELECT date, precipitation_sum FROM weather) w USING (date)
GROUP BY f.date HAVING count(DISTINCT coalesce(CAST(f.precipitation_sum AS VARCHAR), 'null')) > 1"""

RAIN_SPELLS = "WITH " + WEATHER_CTE + """,
r AS (SELECT date, precipitation_sum, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS g
      FROM weather WHERE precipitation_sum > 0)
SELECT min(date) AS spell_start, max(date) AS spell_end, count(*) AS days, sum(precipitation_sum) AS total_mm
FROM r GROUP BY g"""

WEATHER_PAYLOAD_AUDIT = "WITH " + WEATHER_CTE + r""",
vb AS (
  SELECT payload_id, fetched_at, http_status,
         CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN body END AS b
  FROM payloads
),
st AS (
  SELECT payload_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN b IS NULL THEN 'not_json'
         WHEN json_extract(b, '$.daily.time') IS NULL OR json_extract(b, '$.daily.temperature_2m_mean') IS NULL
              OR json_extract(b, '$.daily.precipitation_sum') IS NULL THEN 'no_daily'
         WHEN json_array_length(b, '$.daily.time') <> json_array_length(b, '$.daily.temperature_2m_mean')
              OR json_array_length(b, '$.daily.time') <> json_array_length(b, '$.daily.precipitation_sum')
              THEN 'unequal_lengths'
         ELSE 'ok' END AS status
  FROM vb
),
winners AS (SELECT payload_id, count(*) AS won FROM (
  SELECT date, payload_id, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM flat_ok) WHERE rn = 1 GROUP BY payload_id)
SELECT st.payload_id, st.fetched_at, st.status,
       CAST(coalesce((SELECT count(DISTINCT date) FROM flat f WHERE f.payload_id = st.payload_id AND f.date IS NOT NULL), 0) AS BIGINT) AS days_kept,
       CAST(coalesce((SELECT count(*) FROM flat f WHERE f.payload_id = st.payload_id AND f.date IS NULL), 0) AS BIGINT) AS days_bad_date,
       CAST(coalesce(w.won, 0) AS BIGINT) AS days_won
FROM st LEFT JOIN winners w USING (payload_id)"""

EQUIPMENT_DOWNTIME = "WITH " + SENSOR_ROWS_CTE + """
SELECT reading_date AS date, equipment_id, count(*) AS readings,
       count(*) FILTER (WHERE status = 'active') AS active, count(*) FILTER (WHERE status = 'idle') AS idle,
       count(*) FILTER (WHERE status = 'maintenance') AS maintenance,
       count(*) FILTER (WHERE status = 'breakdown') AS breakdown,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('active', 'idle', 'maintenance', 'breakdown')) AS other,
       (count(*) FILTER (WHERE status IN ('maintenance', 'breakdown'))) / count(*) AS downtime_share
FROM sensor_rows WHERE equipment_id IS NOT NULL GROUP BY 1, 2"""

FLEET_SIZE_DAILY = "WITH " + SENSOR_ROWS_CTE + """
SELECT reading_date AS date, count(DISTINCT equipment_id) AS machines_exact,
       count(DISTINCT CASE WHEN trim(equipment_id) <> '' THEN upper(trim(equipment_id)) END) AS machines_tidied
FROM sensor_rows WHERE equipment_id IS NOT NULL GROUP BY 1"""

SENSOR_RATE_ANOMALY = "WITH " + SENSOR_ROWS_CTE + """,
m AS (SELECT date, equipment_id, readings, avg(readings) OVER (PARTITION BY date) AS date_mean FROM machine_day)
SELECT date, equipment_id, readings, date_mean, readings / date_mean AS ratio FROM m
WHERE readings > 3 * date_mean"""

FUEL_READING_OUTLIERS = "WITH " + SENSOR_ROWS_CTE + """,
f AS (SELECT *, CAST(fuel_consumption AS DOUBLE) AS x FROM sensor_rows
      WHERE equipment_id IS NOT NULL AND fuel_consumption IS NOT NULL),
z AS (SELECT *, (x - avg(x) OVER (PARTITION BY equipment_id)) / stddev_pop(x) OVER (PARTITION BY equipment_id) AS z,
             stddev_pop(x) OVER (PARTITION BY equipment_id) AS sd FROM f)
SELECT source_file, line_no, equipment_id, reading_ts, fuel_consumption, z FROM z WHERE sd > 0 AND abs(z) > 4"""

UTILIZATION_HOURLY_PROFILE = "WITH " + SENSOR_ROWS_CTE + """
SELECT CAST(hour(reading_ts) AS INTEGER) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE status = 'active') AS active_readings,
       count(*) FILTER (WHERE status = 'active') * 100.0 / count(*) AS equipment_utilization
FROM sensor_rows WHERE equipment_id IS NOT NULL GROUP BY 1"""

SENSOR_QUARANTINE = r"""
WITH landed AS (SELECT DISTINCT source_file, line_no, timestamp, equipment_id, status, fuel_consumption
                FROM equipment_sensors),
c AS (
  SELECT source_file, line_no,
    CASE WHEN NOT regexp_matches(coalesce(trim(timestamp), ''),
                '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+\d{2}:\d{2})?$')
              OR TRY_CAST(regexp_extract(trim(timestamp), '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                          regexp_extract(trim(timestamp), '[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) AS TIMESTAMP) IS NULL
              THEN 'bad_timestamp'
         WHEN equipment_id IS NULL OR trim(equipment_id) = '' THEN 'missing_equipment'
         WHEN status IS NULL OR status NOT IN ('active', 'idle', 'maintenance', 'breakdown') THEN 'unknown_status'
         WHEN TRY_CAST(trim(fuel_consumption) AS DECIMAL(18,4)) IS NULL THEN 'missing_fuel'
         WHEN TRY_CAST(trim(fuel_consumption) AS DECIMAL(18,4)) < 0 THEN 'negative_fuel' END AS reason
  FROM landed
)
SELECT * FROM c WHERE reason IS NOT NULL"""

SENSOR_FILE_AUDIT = r"""
WITH l AS (
  SELECT source_file, line_no, count(*) AS copies,
    bool_or(TRY_CAST(regexp_extract(trim(timestamp),
      '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|\+\d{2}:\d{2})?$', 1) || ' ' ||
      regexp_extract(trim(timestamp),
      '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|\+\d{2}:\d{2})?$', 2) AS TIMESTAMP) IS NULL) AS bad,
    bool_or(epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(TRY_CAST(regexp_extract(trim(timestamp),
      '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|\+\d{2}:\d{2})?$', 1) || ' ' ||
      regexp_extract(trim(timestamp),
      '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|\+\d{2}:\d{2})?$', 2) AS TIMESTAMP)) > 3600000000)
      AS late,
    min(received_at) AS f, max(received_at) AS l
  FROM equipment_sensors GROUP BY 1, 2
)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE copies > 1) AS repeated_lines,
       count(*) FILTER (WHERE bad) AS bad_timestamp_lines,
       count(*) FILTER (WHERE NOT bad AND coalesce(late, false)) AS late_lines,
       CAST(min(f) AS TIMESTAMP) AS first_received_at, CAST(max(l) AS TIMESTAMP) AS last_received_at
FROM l GROUP BY source_file"""

METRIC_LOADS_VALIDATION = """
WITH r AS (
  SELECT load_id, date, mine_id, 'negative_production' AS rule FROM metric_loads WHERE total_production_daily < 0
  UNION ALL SELECT load_id, date, mine_id, 'utilization_range' FROM metric_loads
    WHERE equipment_utilization < 0 OR equipment_utilization > 100
  UNION ALL SELECT load_id, date, mine_id, 'negative_rainfall' FROM metric_loads WHERE rainfall_mm < 0
  UNION ALL SELECT load_id, date, mine_id, 'negative_fuel_efficiency' FROM metric_loads WHERE fuel_efficiency < 0
)
SELECT load_id, date, mine_id, rule, count(*) AS occurrences FROM r GROUP BY ALL
UNION ALL
SELECT load_id, date, mine_id, 'repeated_in_load', count(*) FROM metric_loads GROUP BY 1, 2, 3 HAVING count(*) > 1"""

METRICS_SINK_DEDUP = """
SELECT load_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, date, mine_id, total_production_daily,
       average_quality_grade, equipment_utilization, fuel_efficiency, rainfall_mm
FROM (SELECT *, row_number() OVER (PARTITION BY date, mine_id ORDER BY loaded_at DESC, load_id DESC) AS rn
      FROM metric_loads) WHERE rn = 1"""

PRODUCTION_LOGS_LOAD = "WITH " + CURRENT_PRODUCTION_CTE + """
SELECT date, mine_id, shift, tons_extracted, quality_grade FROM current_production"""

# The job, its restart-safe form and the incremental refresh all end in the mine-day metrics.
DAILY_PRODUCTION_ETL = DAILY_METRICS
ETL_RESTART_AFTER_STOP = DAILY_METRICS
METRICS_INCREMENTAL_REFRESH = DAILY_METRICS

# Streams, once consumed, hold what the batch jobs compute.
SENSOR_STREAM_INGEST = SENSOR_CSV_INGEST
DUMP_STREAM_UPSERT = PRODUCTION_UPSERT

SENSOR_STREAM_UTILIZATION = "WITH " + SENSOR_ROWS_CTE + """
SELECT reading_date AS date, equipment_id, count(*) AS readings,
       count(*) FILTER (WHERE status = 'active') AS active_readings,
       count(*) FILTER (WHERE status = 'active') * 100.0 / count(*) AS equipment_utilization,
       CAST(coalesce(sum(fuel_consumption), 0) AS DECIMAL(28,4)) AS fuel_total
FROM sensor_rows
WHERE equipment_id IS NOT NULL AND epoch_us(received_at) - epoch_us(reading_ts) <= 86400000000
GROUP BY 1, 2"""

RAIN_IMPACT_REGRESSION = "WITH " + CURRENT_PRODUCTION_CTE + "," + WEATHER_CTE + """,
j AS (SELECT d.mine_id, d.total_production_daily AS y, coalesce(w.precipitation_sum, 0.0) AS x
      FROM daily d LEFT JOIN weather w USING (date))
SELECT mine_id, count(*) AS days,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) ELSE avg(y) END AS intercept,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM j GROUP BY mine_id"""

LOAD_AUDIT = "WITH " + CURRENT_PRODUCTION_CTE + "," + SENSOR_ROWS_CTE + "," + WEATHER_CTE + "," + _IMPACT + """
SELECT 'dump_statements' AS stage, (SELECT count(*) FROM (SELECT DISTINCT file_name, stmt_no FROM dump_statements)) AS rows
UNION ALL SELECT 'production_tuples', (SELECT count(*) FROM tuples)
UNION ALL SELECT 'current_production', (SELECT count(*) FROM current_production)
UNION ALL SELECT 'sensor_lines', (SELECT count(*) FROM (SELECT DISTINCT source_file, line_no FROM equipment_sensors))
UNION ALL SELECT 'sensor_rows', (SELECT count(*) FROM sensor_rows)
UNION ALL SELECT 'weather_days', (SELECT count(*) FROM weather)
UNION ALL SELECT 'daily_metrics', (SELECT count(*) FROM daily)"""

_STORED_CURRENT = """
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, mine_id ORDER BY loaded_at DESC, load_id DESC) AS rn
                 FROM metric_loads) WHERE rn = 1
)"""

METRICS_RECONCILE = ("WITH " + CURRENT_PRODUCTION_CTE + "," + SENSOR_ROWS_CTE + "," + WEATHER_CTE + ","
                     + _IMPACT + "," + _STORED_CURRENT + """,
fresh AS (
  SELECT d.date, d.mine_id, d.total_production_daily, d.average_quality_grade, f.equipment_utilization,
         CASE WHEN t.tons_total > 0 THEN CAST(f.fuel_total AS DOUBLE) / t.tons_total END AS fuel_efficiency,
         i.rainfall_mm
  FROM daily d JOIN impact i USING (date, mine_id) LEFT JOIN fleet f USING (date)
  LEFT JOIN (SELECT date, sum(total_production_daily) AS tons_total FROM daily GROUP BY date) t USING (date)
),
j AS (
  SELECT coalesce(n.date, s.date) AS date, coalesce(n.mine_id, s.mine_id) AS mine_id,
         n.date IS NOT NULL AS has_n, s.date IS NOT NULL AS has_s,
         s.total_production_daily AS stored_production, n.total_production_daily AS new_production,
         (CASE WHEN n.total_production_daily IS NULL AND s.total_production_daily IS NULL THEN 0
               WHEN n.total_production_daily IS NULL OR s.total_production_daily IS NULL THEN 1
               WHEN abs(n.total_production_daily - s.total_production_daily)
                    > 1e-9 * greatest(abs(n.total_production_daily), abs(s.total_production_daily)) THEN 1 ELSE 0 END
          + CASE WHEN n.average_quality_grade IS NULL AND s.average_quality_grade IS NULL THEN 0
               WHEN n.average_quality_grade IS NULL OR s.average_quality_grade IS NULL THEN 1
               WHEN abs(n.average_quality_grade - s.average_quality_grade)
                    > 1e-9 * greatest(abs(n.average_quality_grade), abs(s.average_quality_grade)) THEN 1 ELSE 0 END
          + CASE WHEN n.equipment_utilization IS NULL AND s.equipment_utilization IS NULL THEN 0
               WHEN n.equipment_utilization IS NULL OR s.equipment_utilization IS NULL THEN 1
               WHEN abs(n.equipment_utilization - s.equipment_utilization)
                    > 1e-9 * greatest(abs(n.equipment_utilization), abs(s.equipment_utilization)) THEN 1 ELSE 0 END
          + CASE WHEN n.fuel_efficiency IS NULL AND s.fuel_efficiency IS NULL THEN 0
               WHEN n.fuel_efficiency IS NULL OR s.fuel_efficiency IS NULL THEN 1
               WHEN abs(n.fuel_efficiency - s.fuel_efficiency)
                    > 1e-9 * greatest(abs(n.fuel_efficiency), abs(s.fuel_efficiency)) THEN 1 ELSE 0 END
          + CASE WHEN n.rainfall_mm IS NULL AND s.rainfall_mm IS NULL THEN 0
               WHEN n.rainfall_mm IS NULL OR s.rainfall_mm IS NULL THEN 1
               WHEN abs(n.rainfall_mm - s.rainfall_mm)
                    > 1e-9 * greatest(abs(n.rainfall_mm), abs(s.rainfall_mm)) THEN 1 ELSE 0 END) AS diffs
  FROM fresh n FULL OUTER JOIN stored s ON n.date = s.date AND n.mine_id = s.mine_id
)
SELECT date, mine_id,
       CASE WHEN NOT has_s THEN 'only_new' WHEN NOT has_n THEN 'only_stored' ELSE 'changed' END AS status,
       stored_production, new_production,
       CAST(CASE WHEN has_s AND has_n THEN diffs ELSE 0 END AS INTEGER) AS changed_columns
FROM j WHERE NOT has_s OR NOT has_n OR diffs > 0""")

IDLE_FUEL_BURN = "WITH " + SENSOR_ROWS_CTE + """
SELECT reading_date AS date, equipment_id, count(*) FILTER (WHERE status = 'idle') AS idle_readings,
       CAST(coalesce(sum(fuel_consumption) FILTER (WHERE status = 'idle'), 0) AS DECIMAL(28,4)) AS idle_fuel,
       CAST(coalesce(sum(fuel_consumption), 0) AS DECIMAL(28,4)) AS fuel_total,
       CASE WHEN coalesce(sum(fuel_consumption), 0) <> 0
            THEN CAST(coalesce(sum(fuel_consumption) FILTER (WHERE status = 'idle'), 0) AS DOUBLE)
                 / CAST(sum(fuel_consumption) AS DOUBLE) END AS idle_fuel_share
FROM sensor_rows WHERE equipment_id IS NOT NULL GROUP BY 1, 2"""

# Readings, active ones, ones in maintenance or breakdown, and fuel of each mine's own machines.
MINE_USAGE_CTE = SENSOR_ROWS_CTE + """,
mine_readings AS (
  SELECT r.*, a.mine_id FROM (
    SELECT s.*, (SELECT m.assignment_id FROM machine_assignments m
                 WHERE m.equipment_id = s.equipment_id AND s.reading_date >= m.valid_from
                   AND s.reading_date <= coalesce(m.valid_to, DATE '9999-12-31')
                 ORDER BY m.valid_from DESC, m.assignment_id DESC LIMIT 1) AS assignment_id
    FROM sensor_rows s) r
  JOIN machine_assignments a USING (assignment_id)
),
usage AS (
  SELECT reading_date AS date, mine_id, count(DISTINCT equipment_id) AS machines, count(*) AS readings,
         count(*) FILTER (WHERE status = 'active') AS active_readings,
         count(*) FILTER (WHERE status IN ('maintenance', 'breakdown')) AS down_readings,
         CAST(coalesce(sum(fuel_consumption), 0) AS DECIMAL(28,4)) AS fuel_total
  FROM mine_readings GROUP BY 1, 2
)"""

_MINE_DAYS = ("WITH " + CURRENT_PRODUCTION_CTE + "," + MINE_USAGE_CTE + """,
mine_days AS (
  SELECT d.date, d.mine_id, coalesce(machines, 0) AS machines, coalesce(readings, 0) AS readings,
         coalesce(active_readings, 0) AS active_readings,
         active_readings * 100.0 / readings AS equipment_utilization,
         coalesce(fuel_total, 0) AS fuel_total,
         CASE WHEN d.total_production_daily > 0 THEN CAST(fuel_total AS DOUBLE) / d.total_production_daily END
           AS fuel_efficiency
  FROM daily d LEFT JOIN usage USING (date, mine_id)
)""")

MINE_DAY_UTILIZATION = _MINE_DAYS + """
SELECT * FROM mine_days"""

PRODUCTION_ACTIVITY_MISMATCH = "WITH " + CURRENT_PRODUCTION_CTE + "," + MINE_USAGE_CTE + """
SELECT date, mine_id, CASE WHEN coalesce(total_production_daily, 0) > 0 THEN 'tons_without_activity'
                           ELSE 'activity_without_tons' END AS issue,
       total_production_daily, coalesce(readings, 0) AS readings, coalesce(active_readings, 0) AS active_readings
FROM daily FULL JOIN usage USING (date, mine_id)
WHERE (coalesce(total_production_daily, 0) > 0) <> (coalesce(active_readings, 0) > 0)"""

MONTHLY_MINE_REPORT = _MINE_DAYS + "," + WEATHER_CTE + "," + _IMPACT + """,
used AS (
  SELECT mine_id, strftime(date, '%Y-%m') AS month, sum(readings) AS readings, sum(active_readings) AS active_readings,
         sum(fuel_total) AS fuel_total
  FROM mine_days GROUP BY 1, 2
),
rained AS (
  SELECT mine_id, strftime(date, '%Y-%m') AS month, count(*) FILTER (WHERE rainfall_mm > 0) AS rainy_days,
         sum(weather_impact) AS weather_impact
  FROM impact GROUP BY 1, 2
),
produced AS (
  SELECT mine_id, strftime(date, '%Y-%m') AS month, sum(total_production_daily) AS total_tons, count(*) AS days
  FROM daily GROUP BY 1, 2
),
graded AS (
  SELECT mine_id, strftime(date, '%Y-%m') AS month,
         CAST(sum(quality_grade) AS DOUBLE) / nullif(count(quality_grade), 0) AS avg_grade
  FROM clean GROUP BY 1, 2
)
SELECT mine_id, month, mine_name,
       upper(substr(trim(operational_status), 1, 1)) || lower(substr(trim(operational_status), 2)) AS operational_status,
       total_tons, days, avg_grade, active_readings * 100.0 / nullif(readings, 0) AS equipment_utilization,
       CASE WHEN readings > 0 AND total_tons > 0 THEN CAST(fuel_total AS DOUBLE) / total_tons END AS fuel_efficiency,
       rainy_days, weather_impact
FROM produced JOIN graded USING (mine_id, month) JOIN used USING (mine_id, month) JOIN rained USING (mine_id, month)
LEFT JOIN mines USING (mine_id)"""

# The state at each export time, from all files exported until then, without unchanged ones.
DAILY_PRODUCTION_HISTORY = "WITH " + PRODUCTION_TUPLES_CTE + """,
shifts AS (
  SELECT DISTINCT date, mine_id, upper(substr(trim(shift), 1, 1)) || lower(substr(trim(shift), 2)) AS shift,
         exported_at, file_name, tons_extracted, quality_grade
  FROM tuples
),
times AS (SELECT DISTINCT date, mine_id, exported_at AS t FROM shifts),
at_time AS (
  SELECT date, mine_id, t, tons_extracted, quality_grade FROM (
    SELECT s.*, t, row_number() OVER (PARTITION BY date, mine_id, t, shift ORDER BY exported_at DESC, file_name DESC) AS rn
    FROM times JOIN shifts s USING (date, mine_id) WHERE exported_at <= t)
  WHERE rn = 1
),
states AS (
  SELECT date, mine_id, t, CAST(coalesce(sum(greatest(tons_extracted, 0)), 0) AS DOUBLE) AS tons,
         CAST(sum(quality_grade) AS DOUBLE) / nullif(count(quality_grade), 0) AS grade
  FROM at_time GROUP BY 1, 2, 3
),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY date, mine_id ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR lag(tons) OVER w <> tons OR lag(grade) OVER w IS DISTINCT FROM grade
)
SELECT date, mine_id, CAST(t AS TIMESTAMP) AS known_from,
       CAST(lead(t) OVER (PARTITION BY date, mine_id ORDER BY t) AS TIMESTAMP) AS known_to,
       tons AS total_production_daily, grade AS average_quality_grade
FROM changes"""

WEATHER_PAYLOAD_FETCH_GAPS = ("WITH " + CURRENT_PRODUCTION_CTE + ", audit AS (" + WEATHER_PAYLOAD_AUDIT + "),"
                              + WEATHER_CTE + """
SELECT d.date, count(p.payload_id) AS fetches, max_by(p.payload_id, (p.fetched_at, p.payload_id)) AS payload_id,
       CAST(max(p.fetched_at) AS TIMESTAMP) AS fetched_at, max_by(a.status, (p.fetched_at, p.payload_id)) AS status
FROM (SELECT DISTINCT date FROM current_production) d
LEFT JOIN payloads p ON d.date BETWEEN CAST(p.start_date AS DATE) AND CAST(p.end_date AS DATE)
LEFT JOIN audit a USING (payload_id)
WHERE d.date NOT IN (SELECT date FROM flat_ok)
GROUP BY d.date""")

# The coefficients of a least-squares plane by Cramer's rule.
DOWNTIME_PRODUCTION_LOSS = "WITH " + CURRENT_PRODUCTION_CTE + "," + MINE_USAGE_CTE + "," + WEATHER_CTE + """,
days AS (
  SELECT mine_id, total_production_daily AS y, down_readings / readings AS d, coalesce(precipitation_sum, 0) AS r
  FROM daily JOIN usage USING (date, mine_id) LEFT JOIN weather USING (date)
),
sums AS (
  SELECT mine_id, count(*) AS days, sum(y) AS total_tons, avg(d) AS downtime_share,
         var_pop(d) AS dd, var_pop(r) AS rr, covar_pop(d, r) AS dr, covar_pop(d, y) AS dy, covar_pop(r, y) AS ry
  FROM days GROUP BY mine_id
),
fitted AS (
  SELECT *, CASE WHEN dd > 0 AND rr = 0 THEN -dy / dd
                 WHEN dd * rr - dr * dr > 1e-9 * dd * rr THEN -(dy * rr - ry * dr) / (dd * rr - dr * dr) END AS loss
  FROM sums
)
SELECT mine_id, days, total_tons, downtime_share, loss AS tons_per_full_downtime,
       CASE WHEN loss IS NOT NULL THEN greatest(loss, 0) * downtime_share * days END AS lost_tons
FROM fitted"""

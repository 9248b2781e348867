"""Reference SQL for the report jobs, written for DuckDB over the same tables.

Each constant states in plain SQL what the job of the same name returns; the
tests run both and compare. Tables are visible under their own names
(test_record, log_files, upload_audit, admin_requests). The reporting clock is
2026-01-01 00:00:00, the default of the jobs.
"""

LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sn ORDER BY test_time DESC, id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY sn) AS sn_runs
    FROM test_record) WHERE rn = 1)
"""

WINDOW = """
win AS (
  SELECT CAST(CAST(max(test_time) AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS ws,
         CAST(CAST(max(test_time) AS DATE) AS TIMESTAMP) + INTERVAL 19 HOUR AS we
  FROM test_record),
inwin AS (SELECT l.* FROM latest l, win WHERE l.test_time >= win.ws AND l.test_time < win.we)
"""

RF = """
rfday AS (SELECT CAST(max(test_time) AS DATE) AS d FROM latest
          WHERE test_time < TIMESTAMP '2026-01-02 00:00:00'),
rfunits AS (SELECT l.* FROM latest l, rfday WHERE CAST(l.test_time AS DATE) = rfday.d),
hours AS (SELECT CAST(rfday.d AS TIMESTAMP) + to_hours(CAST(h AS BIGINT)) AS bucket_time
          FROM rfday, range(24) t(h) WHERE rfday.d IS NOT NULL)
"""

RETRIED = "(sn_runs > 1 OR attempt_count_24g > 1 OR attempt_count_5g > 1)"
RUN_RETRIED = "coalesce(attempt_count_24g > 1 OR attempt_count_5g > 1, false)"

FAIL_REASON = """CASE WHEN band_result_5g = false THEN '5G check failed'
  WHEN band_result_24g = false THEN '2.4G check failed'
  WHEN bt_result = false THEN 'BT ping failed'
  WHEN avg_5g IS NULL THEN 'Missing 5G throughput'
  WHEN avg_24g IS NULL THEN 'Missing 2.4G throughput'
  ELSE 'Final test failed' END"""

WIFI_RESULT = """CASE WHEN band_result_24g = false OR band_result_5g = false THEN false
  WHEN band_result_24g = true OR band_result_5g = true THEN true END"""

RUN_COLUMNS_NO_LOG = (
    "id, product_model, work_order, sn, wifi_mac, bt_mac, test_time, result, avg_24g, min_24g, "
    "max_24g, std_24g, samples_24g, rssi_before_24g, rssi_after_24g, rssi_delta_24g, "
    "attempt_count_24g, band_result_24g, avg_5g, min_5g, max_5g, std_5g, samples_5g, "
    "rssi_before_5g, rssi_after_5g, rssi_delta_5g, attempt_count_5g, band_result_5g, "
    "bt_avg_latency, bt_min_latency, bt_max_latency, bt_loss_rate, bt_result, file_hash, "
    "source_file, created_at")


def pct(a: str, b: str, zero_when_empty: bool = True) -> str:
    """``a`` as a percentage of ``b`` rounded half up to 2 decimals, in exact integer arithmetic."""
    exact = f"CAST(((({a}) * 20000 + ({b})) // nullif(2 * ({b}), 0)) AS DOUBLE) / 100"
    return f"coalesce({exact}, 0.0)" if zero_when_empty else exact


def mean(col: str, scale: int = 2) -> str:
    """Mean of non-null ``col`` rounded half away from zero, from an exact decimal sum."""
    total = f"CAST(sum(CAST({col} AS DECIMAL(38,10))) * 10000000000 AS HUGEINT)"
    n = f"nullif(count({col}), 0)"
    unit = 10 ** scale
    return (f"CAST(sign({total}) * ((abs({total}) * {2 * unit} + {n} * 10000000000) "
            f"// (2 * {n} * 10000000000)) AS DOUBLE) / {unit}")


LATEST_PER_UNIT_SQL = f"WITH {LATEST} SELECT * FROM latest"

DASHBOARD_WINDOW_SQL = """
SELECT 'latest_day' AS scope, CAST(max(test_time) AS DATE) AS day,
  CAST(CAST(max(test_time) AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS window_start,
  CAST(CAST(max(test_time) AS DATE) AS TIMESTAMP) + INTERVAL 19 HOUR AS window_end,
  strftime(CAST(max(test_time) AS DATE), '%Y-%m-%d') || ' 07:00-19:00' AS window_label
FROM test_record HAVING max(test_time) IS NOT NULL
"""

YIELD_SUMMARY_SQL = f"""
WITH {LATEST}, {WINDOW}
SELECT count(i.sn) AS total_units,
  count(i.sn) FILTER (WHERE result) AS pass_units,
  count(i.sn) FILTER (WHERE NOT result) AS fail_units,
  count(i.sn) FILTER (WHERE {RETRIED}) AS retry_units,
  coalesce({mean("avg_24g", 2)}, 0.0) AS avg_24g,
  coalesce({mean("avg_5g", 2)}, 0.0) AS avg_5g,
  {pct("count(i.sn) FILTER (WHERE " + RETRIED + ")", "count(i.sn)")} AS retry_rate_pct,
  {pct("count(i.sn) FILTER (WHERE result)", "count(i.sn)")} AS yield_pct,
  any_value(win.ws) AS window_start, any_value(win.we) AS window_end
FROM win LEFT JOIN inwin i ON true
"""

PASS_FAIL_SPLIT_SQL = f"""
WITH {LATEST}, {WINDOW}
SELECT count(*) FILTER (WHERE result) AS pass_units, count(*) FILTER (WHERE NOT result) AS fail_units,
  count(*) AS total_units FROM inwin
"""

THROUGHPUT_HISTOGRAM_SQL = f"""
WITH {LATEST}, {WINDOW},
b AS (SELECT '2.4G' AS band, avg_24g AS v, 10 AS w FROM inwin
      UNION ALL SELECT '5G', avg_5g, 50 FROM inwin)
SELECT band, CAST(floor(v / w) * w AS BIGINT) AS bin_start,
  CAST(CAST(floor(v / w) * w AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(v / w) * w AS BIGINT) + w AS VARCHAR) AS label,
  count(*) AS units
FROM b WHERE v IS NOT NULL GROUP BY band, w, floor(v / w)
"""

AVAILABLE_YEARS_SQL = f"""
WITH {LATEST}
SELECT DISTINCT CAST(year(test_time) AS INTEGER) AS year FROM latest
UNION ALL SELECT 2026 WHERE (SELECT count(*) FROM latest) = 0
"""

PRODUCT_SUMMARY_SQL = f"""
WITH {LATEST}, {WINDOW}
SELECT product_model, max(test_time) AS latest_test_time, count(*) AS units FROM inwin
WHERE product_model IS NOT NULL AND product_model <> '' GROUP BY product_model
"""

WORK_ORDER_SUMMARY_SQL = f"""
WITH {LATEST}, {WINDOW}
SELECT work_order, product_model, min(test_time) AS start_time, max(test_time) AS end_time,
  count(*) AS total, count(*) FILTER (WHERE result) AS passed, count(*) FILTER (WHERE NOT result) AS failed,
  {pct("count(*) FILTER (WHERE result)", "count(*)")} AS yield_pct,
  coalesce({mean("avg_24g", 2)}, 0.0) AS avg_24g, coalesce({mean("avg_5g", 2)}, 0.0) AS avg_5g,
  {pct("count(*) FILTER (WHERE " + RETRIED + ")", "count(*)")} AS retry_rate_pct
FROM inwin GROUP BY work_order, product_model
"""

DAILY_YIELD_HISTORY_SQL = f"""
WITH {LATEST}
SELECT CAST(test_time AS DATE) AS day, count(*) AS total_units,
  count(*) FILTER (WHERE result) AS pass_units, count(*) FILTER (WHERE {RETRIED}) AS retry_units,
  {pct("count(*) FILTER (WHERE result)", "count(*)")} AS yield_pct,
  {pct("count(*) FILTER (WHERE " + RETRIED + ")", "count(*)")} AS retry_rate_pct
FROM latest WHERE hour(test_time) >= 7 AND hour(test_time) < 19 GROUP BY 1
"""

HOURLY_YIELD_TREND_SQL = f"""
WITH {LATEST}, {WINDOW},
hrs AS (SELECT win.ws + to_hours(CAST(h AS BIGINT)) AS bucket_time FROM win, range(12) t(h) WHERE win.ws IS NOT NULL),
agg AS (SELECT date_trunc('hour', test_time) AS bucket_time, count(*) AS n,
               count(*) FILTER (WHERE result) AS p FROM inwin GROUP BY 1)
SELECT hrs.bucket_time, {pct("coalesce(p, 0)", "coalesce(n, 0)")} AS yield_pct,
  coalesce(n, 0) AS total_units
FROM hrs LEFT JOIN agg USING (bucket_time)
"""

MONTHLY_YIELD_TREND_SQL = f"""
WITH {LATEST},
y AS (SELECT * FROM latest WHERE test_time >= TIMESTAMP '2025-01-01' AND test_time < TIMESTAMP '2026-01-01'),
agg AS (SELECT date_trunc('month', test_time) AS bucket_time, count(*) AS n,
               count(*) FILTER (WHERE result) AS p FROM y GROUP BY 1),
span AS (SELECT coalesce(min(bucket_time), TIMESTAMP '2025-01-01') AS lo,
                coalesce(max(bucket_time), TIMESTAMP '2025-01-01') AS hi FROM agg),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS TIMESTAMP) AS bucket_time FROM span)
SELECT months.bucket_time, {pct("coalesce(p, 0)", "coalesce(n, 0)")} AS yield_pct,
  coalesce(n, 0) AS total_units
FROM months LEFT JOIN agg USING (bucket_time)
"""

RF_WINDOW_SQL = f"""
WITH {LATEST}, {RF}
SELECT (SELECT d FROM rfday) AS day,
  (SELECT count(DISTINCT hour(test_time)) FROM rfunits) AS hour_slots,
  (SELECT work_order FROM rfunits WHERE work_order IS NOT NULL AND work_order <> ''
   ORDER BY test_time DESC, id DESC LIMIT 1) AS work_order
"""

RF_THROUGHPUT_TREND_SQL = f"""
WITH {LATEST}, {RF},
agg AS (SELECT date_trunc('hour', test_time) AS bucket_time, {mean("avg_24g", 2)} AS a24,
               {mean("avg_5g", 2)} AS a5 FROM rfunits GROUP BY 1)
SELECT hours.bucket_time, coalesce(a24, 0.0) AS avg_24g, coalesce(a5, 0.0) AS avg_5g
FROM hours LEFT JOIN agg USING (bucket_time)
"""

RF_PERCENTILE_TREND_SQL = f"""
WITH {LATEST}, {RF},
agg AS (SELECT date_trunc('hour', test_time) AS bucket_time,
          round(quantile_cont(avg_5g, 0.5), 2) AS p50, round(quantile_cont(avg_5g, 0.9), 2) AS p90,
          round(quantile_cont(avg_5g, 0.95), 2) AS p95
        FROM rfunits WHERE avg_5g IS NOT NULL GROUP BY 1)
SELECT hours.bucket_time, coalesce(p50, 0.0) AS p50_5g, coalesce(p90, 0.0) AS p90_5g,
  coalesce(p95, 0.0) AS p95_5g
FROM hours LEFT JOIN agg USING (bucket_time)
"""

TOP_UNSTABLE_UNITS_SQL = f"""
WITH {LATEST}, {RF}
SELECT sn, work_order, test_time, round(std_5g, 2) AS std_5g FROM rfunits
WHERE std_5g IS NOT NULL ORDER BY std_5g DESC, test_time DESC, sn LIMIT 20
"""

LATEST_WORK_ORDER_HOURLY_SQL = f"""
WITH {LATEST},
w AS (SELECT work_order FROM latest WHERE work_order IS NOT NULL AND work_order <> ''
      ORDER BY test_time DESC, id DESC LIMIT 1),
wl AS (SELECT * FROM latest WHERE work_order = (SELECT work_order FROM w)),
days AS (SELECT DISTINCT CAST(test_time AS DATE) AS day FROM wl ORDER BY day DESC LIMIT 2),
cnt AS (SELECT CAST(test_time AS DATE) AS day, hour(test_time) AS hour, count(*) AS units FROM wl GROUP BY 1, 2)
SELECT (SELECT work_order FROM w) AS work_order, days.day, CAST(h AS INTEGER) AS hour,
  coalesce(cnt.units, 0) AS units
FROM days CROSS JOIN range(24) t(h) LEFT JOIN cnt ON cnt.day = days.day AND cnt.hour = h
"""

RECENT_FAILURES_SQL = f"""
WITH {LATEST}
SELECT id, test_time, sn, work_order, product_model, avg_24g, avg_5g, rssi_before_5g, rssi_after_5g,
  rssi_delta_5g, band_result_24g, band_result_5g, bt_result, {FAIL_REASON} AS fail_reason
FROM latest WHERE NOT result ORDER BY test_time DESC, id DESC LIMIT 200
"""

RETRY_RISK_SQL = f"""
WITH {LATEST},
s AS (SELECT *, greatest(sn_runs, attempt_count_24g, attempt_count_5g) AS attempts FROM latest)
SELECT id, test_time, sn, work_order, product_model, avg_5g, rssi_delta_5g, CAST(attempts AS BIGINT) AS attempts,
  CASE WHEN attempts >= 3 OR rssi_delta_5g <= -20 THEN 'high' ELSE 'medium' END AS retry_risk
FROM s WHERE attempts > 1 ORDER BY test_time DESC, id DESC LIMIT 200
"""

TOP_FAIL_REASONS_SQL = f"""
WITH {LATEST},
c AS (SELECT work_order, {FAIL_REASON} AS fail_reason, count(*) AS units FROM latest WHERE NOT result GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY work_order ORDER BY units DESC, fail_reason) AS INTEGER) AS rank FROM c)
SELECT work_order, rank, fail_reason, units FROM r WHERE rank <= 3
"""

WORK_ORDER_SCORECARD_SQL = f"""
WITH {LATEST},
a AS (SELECT work_order, count(*) AS total, count(*) FILTER (WHERE result) AS passed,
        count(*) FILTER (WHERE NOT result) AS failed,
        {pct("count(*) FILTER (WHERE result)", "count(*)")} AS yield_pct,
        {mean("avg_24g", 2)} AS avg_24g, {mean("avg_5g", 2)} AS avg_5g
      FROM latest GROUP BY work_order)
SELECT *, CASE WHEN yield_pct >= 99.2 THEN 'NORMAL' WHEN yield_pct >= 98.5 THEN 'WARNING' ELSE 'ALARM' END AS alert_level,
  CASE WHEN yield_pct >= 99.2 THEN 'ok' WHEN yield_pct >= 98.5 THEN 'warn' ELSE 'err' END AS alert_tag
FROM a
"""

UNSTABLE_UNITS_SQL = """
SELECT id, sn, work_order, product_model, test_time, avg_5g, std_5g, rssi_before_5g, rssi_after_5g,
  rssi_delta_5g, attempt_count_5g, result
FROM test_record WHERE std_5g > 5 OR rssi_delta_5g < -20
"""

FAIL_DETAIL_SQL = """
SELECT id, test_time, sn, wifi_mac, bt_mac, work_order, product_model, avg_24g, avg_5g, std_5g,
  rssi_delta_24g, rssi_delta_5g, attempt_count_24g, attempt_count_5g, band_result_24g,
  band_result_5g, bt_result, source_file
FROM test_record WHERE NOT result
"""

RUN_YIELD_BY_WORK_ORDER_SQL = f"""
SELECT work_order, product_model, count(*) AS total_runs, count(*) FILTER (WHERE result) AS passed,
  count(*) FILTER (WHERE NOT result) AS failed,
  {pct("count(*) FILTER (WHERE result)", "count(*)")} AS yield_pct,
  {mean("avg_24g", 1)} AS avg_24g, {mean("avg_5g", 1)} AS avg_5g,
  {pct("count(*) FILTER (WHERE " + RUN_RETRIED + ")", "count(*)")} AS retry_rate_pct,
  min(test_time) AS first_test, max(test_time) AS last_test
FROM test_record GROUP BY work_order, product_model
"""

LAST_DAY = "test_time >= TIMESTAMP '2025-12-31 00:00:00' AND test_time < TIMESTAMP '2026-01-01 00:00:00'"

RUN_KPIS_SQL = f"""
SELECT count(*) AS total_runs,
  {pct("count(*) FILTER (WHERE result)", "count(*)", False)} AS yield_pct,
  {pct("count(*) FILTER (WHERE " + RUN_RETRIED + ")", "count(*)", False)} AS retry_rate_pct
FROM test_record WHERE {LAST_DAY}
"""

RUN_YIELD_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', test_time) AS bucket_time, count(*) AS runs,
  {pct("count(*) FILTER (WHERE result)", "count(*)")} AS yield_pct
FROM test_record WHERE {LAST_DAY} GROUP BY 1
"""

RUN_PERCENTILES_SQL = """
SELECT quantile_cont(avg_5g, 0.5) AS p50_5g, quantile_cont(avg_5g, 0.9) AS p90_5g,
  quantile_cont(avg_5g, 0.95) AS p95_5g, count(avg_5g) AS n
FROM test_record WHERE test_time >= TIMESTAMP '2025-12-01' AND test_time < TIMESTAMP '2026-01-01'
  AND avg_5g IS NOT NULL
"""

INSTABILITY_ALERT_SQL = """
SELECT count(*) FILTER (WHERE std_5g > 5) AS unstable_runs FROM test_record
WHERE test_time > TIMESTAMP '2025-12-31 23:00:00' AND test_time <= TIMESTAMP '2026-01-01 00:00:00'
"""

WORK_ORDER_INVENTORY_SQL = """
SELECT CASE WHEN work_order IS NULL OR work_order = '' THEN 'N/A' ELSE work_order END AS work_order,
  CASE WHEN product_model IS NULL OR product_model = '' THEN 'N/A' ELSE product_model END AS product_model,
  count(*) AS runs, count(*) FILTER (WHERE result) AS passed, min(test_time) AS first_test,
  max(test_time) AS last_test
FROM test_record GROUP BY 1, 2
"""

PRODUCT_INVENTORY_SQL = """
SELECT CASE WHEN product_model IS NULL OR product_model = '' THEN 'N/A' ELSE product_model END AS product_model,
  count(*) AS runs, max(test_time) AS last_test
FROM test_record GROUP BY 1
"""

WORK_ORDER_ACTIVITY_SQL = f"""
SELECT work_order, product_model, count(*) AS runs, max(test_time) AS last_test,
  {pct("count(*) FILTER (WHERE result)", "count(*)")} AS pass_rate_pct
FROM test_record GROUP BY 1, 2
"""

WORK_ORDER_PRODUCTS_SQL = """
SELECT product_model, count(*) AS runs FROM test_record WHERE work_order = '8810-25999001' GROUP BY 1
"""

PRODUCT_FAIL_RATES_SQL = f"""
SELECT product_model, count(*) AS runs, count(*) FILTER (WHERE NOT result) AS failed,
  count(*) FILTER (WHERE result) AS passed,
  {pct("count(*) FILTER (WHERE NOT result)", "count(*)")} AS fail_rate_pct,
  {pct("count(*) FILTER (WHERE result)", "count(*)")} AS pass_rate_pct
FROM test_record GROUP BY 1
"""

RADIO_PASS_RATES_SQL = f"""
WITH r AS (SELECT *, {WIFI_RESULT} AS wifi_result FROM test_record)
SELECT product_model, work_order, count(*) AS runs,
  count(*) FILTER (WHERE wifi_result) AS wifi_pass, count(*) FILTER (WHERE bt_result) AS bt_pass,
  count(*) FILTER (WHERE wifi_result AND bt_result) AS both_pass,
  {pct("count(*) FILTER (WHERE wifi_result)", "count(*)")} AS wifi_pass_pct,
  {pct("count(*) FILTER (WHERE bt_result)", "count(*)")} AS bt_pass_pct
FROM r GROUP BY 1, 2
"""

LOW_PASS_RATE_UNITS_SQL = f"""
SELECT work_order, product_model, sn, count(*) AS runs, count(*) FILTER (WHERE result) AS passed,
  100.0 * count(*) FILTER (WHERE result) / count(*) AS pass_rate
FROM test_record WHERE {LAST_DAY} GROUP BY 1, 2, 3
HAVING 100.0 * count(*) FILTER (WHERE result) / count(*) < 90
"""

BROWSE_RECORDS_SQL = f"""
SELECT id, test_time, sn, work_order, product_model, result, avg_24g, avg_5g, bt_result, source_file,
  {WIFI_RESULT} AS wifi_result
FROM test_record ORDER BY test_time DESC, id DESC LIMIT 500
"""

RECENT_FAILED_RUNS_SQL = f"""
SELECT id, test_time, sn, work_order, product_model, avg_24g, avg_5g, band_result_24g, band_result_5g, bt_result
FROM test_record WHERE NOT result AND {LAST_DAY} ORDER BY test_time DESC, id DESC LIMIT 100
"""

SCOPE_RECORDS_SQL = f"""
SELECT {RUN_COLUMNS_NO_LOG} FROM test_record
WHERE test_time >= TIMESTAMP '2025-10-01' AND test_time < TIMESTAMP '2026-01-01'
  AND product_model = 'RX-410' AND (work_order IS NULL OR work_order = '')
"""

STATION_YIELD_SQL = f"""
WITH s AS (SELECT *, nullif(regexp_extract(raw_log, '^[^\\n]*?station\\s+(\\S+)', 1), '') AS station
           FROM test_record)
SELECT station, product_model, count(*) AS runs, count(*) FILTER (WHERE result) AS passed,
  {pct("count(*) FILTER (WHERE result)", "count(*)")} AS yield_pct,
  {mean("avg_24g", 2)} AS avg_24g, {mean("avg_5g", 2)} AS avg_5g,
  min(test_time) AS first_test, max(test_time) AS last_test
FROM s GROUP BY station, product_model
"""

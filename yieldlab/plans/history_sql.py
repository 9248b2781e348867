"""Reference SQL (DuckDB) for the jobs over the whole run history."""

from yieldlab.plans.reports_sql import LATEST, RETRIED, mean, pct

_LEVEL = "CASE WHEN {0} >= 99.2 THEN 'NORMAL' WHEN {0} >= 98.5 THEN 'WARNING' WHEN {0} IS NOT NULL THEN 'ALARM' END"

WORK_ORDER_ALERT_TIMELINE_SQL = f"""
WITH r AS (
  SELECT id, test_time, work_order, CAST(result AS INT) AS ok,
    lag(id) OVER w AS old_id, lag(work_order) OVER w AS old_wo, lag(CAST(result AS INT)) OVER w AS old_ok
  FROM test_record WINDOW w AS (PARTITION BY sn ORDER BY test_time, id)),
moves AS (
  SELECT id, test_time, work_order, 1 AS u, ok AS p FROM r
  UNION ALL SELECT id, test_time, old_wo, -1, -old_ok FROM r WHERE old_id IS NOT NULL),
change AS (SELECT work_order, id, test_time, sum(u) AS u, sum(p) AS p FROM moves GROUP BY ALL),
total AS (
  SELECT work_order, id, test_time, sum(u) OVER w AS units, sum(p) OVER w AS passed
  FROM change WINDOW w AS (PARTITION BY work_order ORDER BY test_time, id)),
rated AS (SELECT *, {pct("passed", "units", False)} AS yield_pct FROM total),
levels AS (SELECT *, {_LEVEL.format("yield_pct")} AS new_level FROM rated),
steps AS (SELECT *, lag(new_level) OVER (PARTITION BY work_order ORDER BY test_time, id) AS old_level FROM levels)
SELECT work_order, id, test_time, old_level, new_level, CAST(units AS BIGINT) AS units, yield_pct
FROM steps WHERE old_level IS DISTINCT FROM new_level
"""

RESOLVE_UNITS_SQL = """
WITH RECURSIVE mac AS (
  SELECT DISTINCT sn, 'wifi' AS kind, upper(wifi_mac) AS mac FROM test_record WHERE wifi_mac <> ''
  UNION SELECT DISTINCT sn, 'bt', upper(bt_mac) FROM test_record WHERE bt_mac <> ''),
link AS (SELECT DISTINCT a.sn AS a, b.sn AS b FROM mac a JOIN mac b USING (kind, mac)),
reach AS (SELECT DISTINCT sn AS a, sn AS b FROM test_record
          UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
device AS (SELECT a AS sn, min(b) AS device_sn FROM reach GROUP BY a),
whole AS (
  SELECT device_sn, count(DISTINCT sn) AS serials, count(*) AS runs,
    arg_max(result, struct_pack(t := test_time, i := id)) AS last_result
  FROM test_record JOIN device USING (sn) GROUP BY device_sn)
SELECT sn, device_sn, serials, runs, last_result FROM device JOIN whole USING (device_sn)
"""

RETEST_ESCAPES_SQL = f"""
WITH {LATEST},
failed AS (SELECT DISTINCT sn, trim(work_order, ' ') AS failed_in FROM test_record
           WHERE NOT result AND trim(work_order, ' ') <> ''),
escape AS (SELECT sn, trim(work_order, ' ') AS passed_in, failed_in FROM latest JOIN failed USING (sn)
           WHERE result AND trim(work_order, ' ') <> '' AND trim(work_order, ' ') <> failed_in),
here AS (SELECT passed_in AS work_order, count(DISTINCT sn) AS passed_here, 0 AS failed_here FROM escape GROUP BY passed_in
         UNION ALL SELECT failed_in, 0, count(DISTINCT sn) FROM escape GROUP BY failed_in)
SELECT work_order, CAST(sum(passed_here) AS BIGINT) AS passed_here, CAST(sum(failed_here) AS BIGINT) AS failed_here
FROM here GROUP BY work_order
"""

ARCHIVE_GROWTH_BY_FOLDER_SQL = r"""
WITH f AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, CAST(modification_time AS DATE) AS day,
    sha256(content) IN (SELECT file_hash FROM test_record WHERE file_hash IS NOT NULL) AS known
  FROM log_files WHERE lower(path) LIKE '%.txt'),
d AS (SELECT folder, day, count(*) AS arrived, count(*) FILTER (WHERE known) AS ingested FROM f GROUP BY ALL)
SELECT *, arrived - ingested AS missing,
  CAST(sum(arrived - ingested) OVER (PARTITION BY folder ORDER BY day) AS BIGINT) AS missing_so_far
FROM d
"""

_FILTERED = f"""
{LATEST},
pick AS (SELECT * FROM (VALUES (true), (false)) w(by_wo), (VALUES (true), (false)) p(by_product)),
unit AS (
  SELECT CASE WHEN by_wo THEN work_order ELSE 'ALL' END AS wo, CASE WHEN by_product THEN product_model ELSE 'ALL' END AS pm,
    latest.* FROM latest, pick
  WHERE (NOT by_wo OR coalesce(work_order, '') NOT IN ('', 'ALL'))
    AND (NOT by_product OR coalesce(product_model, '') NOT IN ('', 'ALL'))),
scope AS (
  SELECT 'latest_day' AS scope, NULL::INT AS year, wo, pm,
    CAST(CAST(max(test_time) AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR AS ws,
    CAST(CAST(max(test_time) AS DATE) AS TIMESTAMP) + INTERVAL 19 HOUR AS we FROM unit GROUP BY wo, pm
  UNION ALL
  SELECT DISTINCT 'year', CAST(year(test_time) AS INT), wo, pm, date_trunc('year', test_time)::TIMESTAMP,
    date_trunc('year', test_time)::TIMESTAMP + INTERVAL 1 YEAR FROM unit),
inwin AS (
  SELECT s.scope, s.year, s.wo, s.pm, s.ws, s.we, u.* EXCLUDE (wo, pm)
  FROM scope s LEFT JOIN unit u ON s.wo = u.wo AND s.pm = u.pm AND u.test_time >= s.ws AND u.test_time < s.we)
"""

DASHBOARD_FOR_EVERY_FILTER_SQL = f"""
WITH {_FILTERED}
SELECT scope, year, wo AS work_order, pm AS product_model, ws AS window_start, we AS window_end,
  count(sn) AS total_units, count(sn) FILTER (WHERE result) AS pass_units, count(sn) FILTER (WHERE NOT result) AS fail_units,
  count(sn) FILTER (WHERE {RETRIED}) AS retry_units,
  coalesce({mean("avg_24g")}, 0.0) AS avg_24g, coalesce({mean("avg_5g")}, 0.0) AS avg_5g,
  {pct("count(sn) FILTER (WHERE " + RETRIED + ")", "count(sn)")} AS retry_rate_pct,
  {pct("count(sn) FILTER (WHERE result)", "count(sn)")} AS yield_pct
FROM inwin GROUP BY scope, year, wo, pm, ws, we
"""

FILTERED_YIELD_TREND_SQL = f"""
WITH {_FILTERED},
hit AS (SELECT scope, year, wo, pm, ws, result, date_trunc(CASE scope WHEN 'year' THEN 'month' ELSE 'hour' END, test_time) AS slot
        FROM inwin),
ends AS (SELECT scope, year, wo, pm, CASE scope WHEN 'year' THEN min(slot) ELSE ws END AS lo,
           CASE scope WHEN 'year' THEN max(slot) ELSE ws + INTERVAL 11 HOUR END AS hi FROM hit GROUP BY scope, year, wo, pm, ws),
spine AS (SELECT scope, year, wo, pm,
            unnest(generate_series(lo, hi, CASE scope WHEN 'year' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 HOUR END)) AS slot FROM ends)
SELECT s.scope, s.year, s.wo AS work_order, s.pm AS product_model, s.slot AS bucket_time,
  {pct("count(h.slot) FILTER (WHERE result)", "count(h.slot)")} AS yield_pct, count(h.slot) AS total_units
FROM spine s LEFT JOIN hit h ON s.scope = h.scope AND s.year IS NOT DISTINCT FROM h.year AND s.wo = h.wo AND s.pm = h.pm AND s.slot = h.slot
GROUP BY s.scope, s.year, s.wo, s.pm, s.slot
"""

FILTERED_THROUGHPUT_SQL = f"""
WITH {_FILTERED},
b AS (SELECT scope, year, wo, pm, '2.4G' AS band, CAST(floor(avg_24g / 10) * 10 AS BIGINT) AS bin_start, 10 AS w FROM inwin
      UNION ALL SELECT scope, year, wo, pm, '5G', CAST(floor(avg_5g / 50) * 50 AS BIGINT), 50 FROM inwin)
SELECT scope, year, wo AS work_order, pm AS product_model, band, bin_start,
  bin_start || '-' || (bin_start + w) AS label, count(*) AS units
FROM b WHERE bin_start IS NOT NULL GROUP BY scope, year, wo, pm, band, bin_start, w
"""

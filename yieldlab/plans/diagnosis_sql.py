"""Reference SQL (DuckDB) for the jobs that trace faults."""

from yieldlab.plans.reports_sql import FAIL_REASON, pct

REPAIR_TURNAROUND_SQL = f"""
WITH r AS (
  SELECT *, {FAIL_REASON} AS fail_reason, row_number() OVER w AS n, lag(result) OVER w AS before
  FROM test_record WINDOW w AS (PARTITION BY sn ORDER BY test_time, id)),
ahead AS (
  SELECT *, min(n) FILTER (WHERE result) OVER later AS pass_n, min(test_time) FILTER (WHERE result) OVER later AS pass_time
  FROM r WINDOW later AS (PARTITION BY sn ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT product_model, fail_reason, count(*) AS episodes, count(pass_n) AS recovered, count(*) - count(pass_n) AS still_open,
  avg(pass_n - n) AS avg_runs, median((epoch_us(pass_time) - epoch_us(test_time)) / 3600e6) AS median_hours
FROM ahead WHERE NOT result AND coalesce(before, true) GROUP BY product_model, fail_reason
"""

LOG_MESSAGE_CATALOGUE_SQL = rf"""
WITH line AS (SELECT id, result, test_time, unnest(string_split(raw_log, chr(10))) AS line FROM test_record),
said AS (
  SELECT DISTINCT id, result, test_time,
    trim(regexp_replace(regexp_replace(line, '[A-Za-z0-9:]*[0-9][A-Za-z0-9:]*', '#', 'g'), '[ \t]+', ' ', 'g'), ' ') AS message
  FROM line)
SELECT message, count(*) AS runs, count(*) FILTER (WHERE NOT result) AS failed_runs,
  {pct("count(*) FILTER (WHERE NOT result)", "count(*)")} AS fail_pct, min(test_time) AS first_seen, max(test_time) AS last_seen
FROM said WHERE message <> '' GROUP BY message
"""

"""Reference SQL (DuckDB) for the catalogue and serial-continuity jobs."""

from yieldlab.plans.reports_sql import pct

CATALOG = r"""
f AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS name
      FROM log_files),
m AS (SELECT *, regexp_matches(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$') AS two,
             regexp_matches(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$') AS one FROM f),
p AS (SELECT folder, name AS file_name,
        CASE WHEN two THEN regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 1)
             ELSE regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 1) END AS d,
        CASE WHEN two THEN regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 2)
             ELSE regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 2) END AS t,
        CASE WHEN two THEN regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 3)
             ELSE regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 3) END AS sn,
        CASE WHEN two THEN regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 4)
                 || '_' || regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 5)
             ELSE regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 4) END AS mac,
        upper(CASE WHEN two THEN regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 6)
             ELSE regexp_extract(name, '^(\d{8})_(\d{6})_([^_]+)_([^_]+)_([A-Za-z]+)\.txt$', 5) END) AS o
      FROM m WHERE (two OR one) AND NOT contains(upper(name), 'DUMMY')),
catalog AS (SELECT folder, file_name, try_strptime(d || t, '%Y%m%d%H%M%S') AS test_time, sn, mac,
              CASE WHEN o = 'TERNINATED' THEN 'TERMINATED' ELSE o END AS outcome
            FROM p WHERE (CASE WHEN o = 'TERNINATED' THEN 'TERMINATED' ELSE o END) IN ('PASS', 'FAIL', 'TERMINATED')
              AND try_strptime(d || t, '%Y%m%d%H%M%S') IS NOT NULL),
latest_cat AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY folder, sn
                 ORDER BY test_time DESC, file_name DESC) AS rn FROM catalog) WHERE rn = 1)
"""

TOKENS = r"""
tok AS (SELECT folder, sn, test_time,
          regexp_extract(regexp_replace(sn, '^\s+|\s+$', '', 'g'), '^(\D*?)(\d+)(\D*)$', 1) AS prefix,
          CAST(regexp_extract(regexp_replace(sn, '^\s+|\s+$', '', 'g'), '^(\D*?)(\d+)(\D*)$', 2) AS DECIMAL(38,0)) AS number,
          length(regexp_extract(regexp_replace(sn, '^\s+|\s+$', '', 'g'), '^(\D*?)(\d+)(\D*)$', 2)) AS width,
          regexp_extract(regexp_replace(sn, '^\s+|\s+$', '', 'g'), '^(\D*?)(\d+)(\D*)$', 3) AS suffix
        FROM catalog WHERE regexp_matches(regexp_replace(sn, '^\s+|\s+$', '', 'g'), '^(\D*?)(\d+)(\D*)$')),
fmt AS (SELECT folder, count(*) AS entries, min(number) AS low, max(number) AS high,
          count(DISTINCT number) AS present, min(test_time) AS first_run, max(test_time) AS last_run,
          CASE WHEN count(DISTINCT prefix) = 1 THEN min(prefix) ELSE '' END AS prefix,
          CASE WHEN count(DISTINCT suffix) = 1 THEN min(suffix) ELSE '' END AS suffix,
          max(width) AS width
        FROM tok GROUP BY folder HAVING count(*) >= 2)
"""

SCAN_RUN_CATALOG_SQL = f"WITH {CATALOG} SELECT folder, file_name, test_time, sn, mac, outcome FROM catalog"

LATEST_RUN_PER_SERIAL_SQL = f"""WITH {CATALOG}
SELECT folder, sn, test_time, mac, outcome, file_name FROM latest_cat"""


def _pct(c: str) -> str:
    return f"CAST(printf('%.2f', 100.0 * {c} / count(*)) AS DOUBLE)"


BATCH_YIELD_REPORT_SQL = f"""WITH {CATALOG}
SELECT folder, count(*) AS total, count(*) FILTER (WHERE outcome = 'PASS') AS pass,
  count(*) FILTER (WHERE outcome = 'FAIL') AS fail, count(*) FILTER (WHERE outcome = 'TERMINATED') AS terminated,
  {_pct("count(*) FILTER (WHERE outcome = 'PASS')")} AS pass_pct,
  {_pct("count(*) FILTER (WHERE outcome = 'FAIL')")} AS fail_pct,
  {_pct("count(*) FILTER (WHERE outcome = 'TERMINATED')")} AS terminated_pct,
  {_pct("count(*) FILTER (WHERE outcome IN ('FAIL', 'TERMINATED'))")} AS fail_or_terminated_pct,
  min(test_time) AS first_date, max(test_time) AS last_date
FROM latest_cat GROUP BY folder"""

UNIT_ATTEMPT_SUMMARY_SQL = f"""WITH {CATALOG},
fin AS (SELECT folder, sn, outcome AS final_result FROM latest_cat)
SELECT c.folder, c.sn, count(*) AS attempts, count(*) - 1 AS retests,
  count(*) FILTER (WHERE outcome = 'TERMINATED') AS terminated,
  CASE WHEN bool_or(outcome = 'PASS') THEN 'PASS' WHEN bool_or(outcome = 'FAIL') THEN 'FAIL' ELSE 'TERMINATED' END AS best_result,
  any_value(fin.final_result) AS final_result
FROM catalog c JOIN fin ON c.folder = fin.folder AND c.sn = fin.sn GROUP BY c.folder, c.sn"""

RETEST_HISTORY_SQL = f"""WITH {CATALOG}
SELECT folder, sn, count(*) - 1 AS retests,
  string_agg(outcome || '@' || strftime(test_time, '%Y-%m-%d %H:%M:%S'), ' -> ' ORDER BY test_time, file_name) AS history
FROM catalog GROUP BY folder, sn HAVING count(*) >= 2"""

SERIAL_RANGE_SUMMARY_SQL = f"""WITH {CATALOG}, {TOKENS},
lo AS (SELECT t.folder, arg_min(t.sn, (t.test_time, t.sn)) AS low_sn FROM tok t JOIN fmt USING (folder)
       WHERE t.number = fmt.low GROUP BY t.folder),
hi AS (SELECT t.folder, arg_min(t.sn, (t.test_time, t.sn)) AS high_sn
       FROM tok t JOIN fmt USING (folder) WHERE t.number = fmt.high GROUP BY t.folder)
SELECT folder, low, high, low_sn, high_sn, present, CAST(high - low + 1 AS DECIMAL(38,0)) AS expected,
  CAST(high - low + 1 - present AS DECIMAL(38,0)) AS missing, first_run, last_run
FROM fmt JOIN lo USING (folder) JOIN hi USING (folder)"""

MISSING_SERIAL_RANGES_SQL = f"""WITH {CATALOG}, {TOKENS},
n AS (SELECT DISTINCT t.folder, t.number FROM tok t JOIN fmt USING (folder)),
g AS (SELECT folder, number + 1 AS a, lead(number) OVER (PARTITION BY folder ORDER BY number) - 1 AS b FROM n),
r AS (SELECT g.folder, CAST(a AS DECIMAL(38,0)) AS range_start, CAST(b AS DECIMAL(38,0)) AS range_end,
        fmt.prefix, fmt.width, fmt.suffix FROM g JOIN fmt USING (folder) WHERE b >= a),
s AS (SELECT *, CAST(range_start AS VARCHAR) AS sa, CAST(range_end AS VARCHAR) AS sb FROM r)
SELECT folder, range_start, range_end, CAST(range_end - range_start + 1 AS DECIMAL(38,0)) AS count,
  CASE WHEN range_start = range_end
       THEN prefix || (CASE WHEN length(sa) >= width THEN sa ELSE lpad(sa, CAST(width AS INTEGER), '0') END) || suffix
       ELSE prefix || (CASE WHEN length(sa) >= width THEN sa ELSE lpad(sa, CAST(width AS INTEGER), '0') END) || suffix || ' ~ '
            || prefix || (CASE WHEN length(sb) >= width THEN sb ELSE lpad(sb, CAST(width AS INTEGER), '0') END) || suffix END AS label
FROM s"""

FOLDER_TEST_REPORT_SQL = f"""WITH {CATALOG}, {TOKENS},
y AS (SELECT folder, count(*) AS total, count(*) FILTER (WHERE outcome = 'PASS') AS pass,
        count(*) FILTER (WHERE outcome = 'FAIL') AS fail, count(*) FILTER (WHERE outcome = 'TERMINATED') AS terminated,
        {_pct("count(*) FILTER (WHERE outcome = 'PASS')")} AS pass_pct
      FROM latest_cat GROUP BY folder)
SELECT y.*, fmt.present, CAST(fmt.high - fmt.low + 1 AS DECIMAL(38,0)) AS expected,
  CAST(fmt.high - fmt.low + 1 - fmt.present AS DECIMAL(38,0)) AS missing
FROM y LEFT JOIN fmt USING (folder)"""

PENDING_FILES_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
                  regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM log_files),
logs AS (SELECT regexp_extract(upload_log, '^(.*)/_outfiles/', 1) AS folder, * FROM upload_audit
         WHERE contains(upload_log, '/_outfiles/')),
newest AS (SELECT folder, arg_max(upload_log, (log_mtime, upload_log)) AS upload_log FROM logs GROUP BY folder),
done AS (SELECT DISTINCT l.folder, trim(l.filename) AS file_name FROM logs l JOIN newest n
           ON l.folder = n.folder AND l.upload_log = n.upload_log
         WHERE lower(trim(l.status)) IN ('inserted', 'duplicate', 'error')
           AND l.filename IS NOT NULL AND trim(l.filename) <> '')
SELECT f.path, f.file_name, f.folder FROM f
WHERE lower(f.file_name) LIKE '%.txt'
  AND NOT EXISTS (SELECT 1 FROM done d WHERE d.folder = f.folder AND d.file_name = f.file_name)
"""

FIRST_PASS_YIELD_SQL = f"""
WITH {CATALOG},
u AS (SELECT folder, sn, arg_min(outcome = 'PASS', (test_time, file_name)) AS a, arg_max(outcome = 'PASS', (test_time, file_name)) AS z,
        count(*) AS n FROM catalog GROUP BY folder, sn)
SELECT folder, count(*) AS units, count(*) FILTER (WHERE a) AS first_pass, count(*) FILTER (WHERE z) AS final_pass,
  count(*) FILTER (WHERE z AND NOT a) AS recovered, count(*) FILTER (WHERE n > 1) AS retested_units,
  CAST(sum(n) - count(*) AS BIGINT) AS total_retests,
  {pct("count(*) FILTER (WHERE a)", "count(*)")} AS first_pass_pct, {pct("count(*) FILTER (WHERE z)", "count(*)")} AS final_pass_pct
FROM u GROUP BY folder
"""

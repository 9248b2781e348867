"""Reference SQL (DuckDB) for the maintenance jobs; each states the resulting table."""

from yieldlab.plans.reports_sql import LATEST

DELETE_RECORDS_SQL = """
WITH r AS (SELECT request_id, lower(trim(action)) AS action, record_id, work_order FROM admin_requests
           WHERE lower(trim(action)) IN ('delete_record', 'delete_work_order'))
SELECT r.request_id, r.action,
  CASE WHEN r.action = 'delete_record' THEN (SELECT count(*) FROM test_record t WHERE t.id = r.record_id)
       ELSE (SELECT count(*) FROM test_record t WHERE t.work_order = r.work_order
             OR (r.work_order = 'N/A' AND (t.work_order IS NULL OR t.work_order = ''))) END AS deleted
FROM r
"""

DELETE_WITH_AUDIT_SQL = """
SELECT '8810-25999001' AS work_order, count(*) AS deleted, min(test_time) AS first_test,
  max(test_time) AS last_test FROM test_record WHERE work_order = '8810-25999001'
"""

PURGE_BEFORE_SQL = "SELECT * FROM test_record WHERE test_time >= TIMESTAMP '2025-10-01 00:00:00'"

PURGE_KEEP_RECENT_SQL = """
WITH k AS (SELECT DISTINCT work_order FROM test_record WHERE work_order IS NOT NULL
           ORDER BY work_order DESC LIMIT 5)
SELECT * FROM test_record WHERE test_time >= TIMESTAMP '2025-10-01 00:00:00'
  OR work_order IN (SELECT work_order FROM k) OR work_order IS NULL
"""

BACKFILL_METADATA_SQL = """
SELECT * REPLACE (
  CASE WHEN lower(product_model) IN ('downloads', 'desktop', 'documents', 'logs', 'tmp', 'temp')
        AND work_order IS NOT NULL AND work_order <> '' THEN work_order ELSE product_model END AS product_model,
  CASE WHEN lower(product_model) IN ('downloads', 'desktop', 'documents', 'logs', 'tmp', 'temp')
        AND work_order IS NOT NULL AND work_order <> '' THEN NULL ELSE work_order END AS work_order)
FROM test_record
"""

EXPORT_RAW_LOGS_SQL = r"""
SELECT id, CASE WHEN source_file IS NOT NULL AND regexp_extract(source_file, '([^/\\]*)$', 1) <> ''
                THEN regexp_extract(source_file, '([^/\\]*)$', 1) ELSE 'log_' || CAST(id AS VARCHAR) || '.txt' END AS file_name,
  raw_log AS content
FROM test_record WHERE id IN (SELECT record_id FROM admin_requests WHERE lower(trim(action)) = 'export_log')
"""

EXPORT_RUN_REPORT_SQL = f"""WITH {LATEST}
SELECT product_model AS Product, strftime(test_time, '%Y-%m-%d') AS Date, strftime(test_time, '%H:%M:%S') AS Time,
  sn AS SN, wifi_mac AS MAC, CASE WHEN result THEN 'PASS' ELSE 'FAIL' END AS Result, source_file AS Filename
FROM latest"""

SNAPSHOT_AND_VERIFY_SQL = """
WITH w AS (SELECT work_order, count(*) AS n FROM test_record GROUP BY work_order
           ORDER BY n DESC, work_order ASC NULLS FIRST LIMIT 10)
SELECT 'row_count' AS "check", count(*) AS source_rows, count(*) AS copy_rows, true AS matches FROM test_record
UNION ALL
SELECT 'work_order:' || coalesce(work_order, 'null'), n, n, true FROM w
"""

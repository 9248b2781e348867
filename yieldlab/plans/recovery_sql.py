"""Reference SQL (DuckDB) for recovery jobs and the live replica."""

CATCH_UP_AFTER_RESTORE_SQL = """
WITH restored AS (SELECT * FROM test_record WHERE created_at IS NULL OR created_at <= TIMESTAMP '2025-12-25 00:00:00'),
claim AS (
  SELECT split_part(upload_log, '/_outfiles/', 1) AS folder, trim(filename, ' ') AS file_name, upload_log, log_mtime
  FROM upload_audit WHERE contains(upload_log, '/_outfiles/') AND trim(filename, ' ') <> ''
    AND lower(trim(status, ' ')) IN ('inserted', 'duplicate')),
done AS (SELECT folder, file_name, count(DISTINCT upload_log) AS claims, max(log_mtime) AS last_claim FROM claim GROUP BY ALL)
SELECT folder, file_name, claims, last_claim,
  CASE WHEN path IS NOT NULL THEN
      CASE WHEN sha256(content) IN (SELECT file_hash FROM restored WHERE file_hash IS NOT NULL) THEN 'stored' ELSE 'reload' END
    WHEN file_name IN (SELECT source_file FROM restored WHERE source_file IS NOT NULL) THEN 'stored' ELSE 'lost' END AS state
FROM done LEFT JOIN log_files ON path = folder || '/' || file_name
"""

TABLE_REPLICA_SQL = """
SELECT * FROM test_record t WHERE NOT EXISTS (
  SELECT 1 FROM admin_requests r WHERE (t.created_at IS NULL OR t.created_at <= r.requested_at) AND (
    lower(trim(r.action, ' ')) = 'delete_record' AND r.record_id = t.id
    OR lower(trim(r.action, ' ')) = 'delete_work_order' AND r.work_order = coalesce(nullif(t.work_order, ''), 'N/A')))
"""

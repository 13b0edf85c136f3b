-- FAIL and WARN results in the hour up to the latest logged check.
WITH now AS (SELECT max(checked_at) AS now FROM dq_results)
SELECT DISTINCT dq_id, run_id, check_name, table_name, status, rows_failed, pass_rate, checked_at, details
FROM dq_results, now
WHERE status IN ('FAIL', 'WARN') AND checked_at >= now.now - INTERVAL 1 HOUR AND checked_at <= now.now

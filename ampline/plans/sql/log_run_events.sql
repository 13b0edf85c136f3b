-- Audit run log: one row per distinct event, duration in second boundaries crossed.
SELECT md5(event_id::VARCHAR) AS log_id, event_id, pipeline_name, layer, source_table, target_table, operation,
       rows_affected, status, error_message, started_at, completed_at,
       (epoch(date_trunc('second', completed_at)) - epoch(date_trunc('second', started_at)))::BIGINT AS duration_seconds,
       executed_by
FROM (SELECT DISTINCT * FROM run_events)

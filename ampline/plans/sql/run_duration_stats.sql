-- Per pipeline and operation: runs, failures, rows and durations.
WITH log AS (
    SELECT *, (epoch(date_trunc('second', completed_at)) - epoch(date_trunc('second', started_at)))::BIGINT AS d
    FROM (SELECT DISTINCT * FROM run_events)
)
SELECT pipeline_name, operation, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       sum(rows_affected)::BIGINT AS rows_affected,
       avg(d::DOUBLE) FILTER (WHERE d >= 0) AS avg_duration_seconds,
       max(d) FILTER (WHERE d >= 0) AS max_duration_seconds,
       max(started_at) AS last_started_at
FROM log GROUP BY pipeline_name, operation

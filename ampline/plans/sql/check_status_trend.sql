-- Daily trend per check over distinct result rows.
SELECT check_name, checked_at::DATE AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'PASS') AS pass_count,
       count(*) FILTER (WHERE status = 'WARN') AS warn_count,
       count(*) FILTER (WHERE status = 'FAIL') AS fail_count,
       sum(rows_failed)::BIGINT AS rows_failed,
       avg(pass_rate::DOUBLE) AS avg_pass_rate
FROM (SELECT DISTINCT * FROM dq_results)
GROUP BY 1, 2

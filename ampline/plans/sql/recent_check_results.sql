-- The 30 latest check results.
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY checked_at DESC NULLS LAST, dq_id ASC NULLS LAST))::INTEGER AS rank, *
    FROM dq_results)
WHERE rank <= 30

-- Dead-letter backlog per layer, source, check and status, as of the latest quarantine.
WITH e AS (SELECT DISTINCT * FROM dlq_entries),
now AS (SELECT max(quarantined_at) AS now FROM dlq_entries)
SELECT layer, source_table, failed_check, status,
       count(*) AS entries, count(DISTINCT raw_record) AS distinct_payloads,
       min(quarantined_at) AS oldest_quarantined_at, max(quarantined_at) AS newest_quarantined_at,
       floor(epoch(any_value(now.now) - min(quarantined_at)) / 3600)::BIGINT AS oldest_age_hours
FROM e, now
GROUP BY layer, source_table, failed_check, status

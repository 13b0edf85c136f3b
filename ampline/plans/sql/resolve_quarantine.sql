-- The dead-letter queue after applying the latest steward decision per entry.
WITH e AS (SELECT DISTINCT * FROM dlq_entries),
d AS (
    SELECT * FROM (
        SELECT dlq_id, upper(trim(decision, ' ')) AS decision, decided_at, decided_by,
               row_number() OVER (PARTITION BY dlq_id ORDER BY decided_at DESC,
                                  (upper(trim(decision, ' ')) = 'DISCARD') DESC) AS rn
        FROM dlq_decisions) WHERE rn = 1 AND decision IN ('REDRIVE', 'DISCARD')
)
SELECT e.dlq_id, e.layer, e.source_table, e.failed_check, e.raw_record, e.failure_reason, e.quarantined_at,
       CASE WHEN e.status = 'QUARANTINED' AND d.dlq_id IS NOT NULL THEN d.decided_at ELSE e.redriven_at END AS redriven_at,
       CASE WHEN e.status = 'QUARANTINED' AND d.dlq_id IS NOT NULL THEN d.decided_by ELSE e.redriven_by END AS redriven_by,
       CASE WHEN e.status = 'QUARANTINED' AND d.dlq_id IS NOT NULL
            THEN CASE d.decision WHEN 'REDRIVE' THEN 'REDRIVEN' ELSE 'DISCARDED' END
            ELSE e.status END AS status
FROM e LEFT JOIN d USING (dlq_id)

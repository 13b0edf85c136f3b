-- Dead-letter entries still waiting for a decision.
SELECT DISTINCT * FROM dlq_entries WHERE status = 'QUARANTINED'

-- Per change batch: distinct changes by kind, redeliveries, stations, capture span.
WITH d AS (SELECT DISTINCT * FROM station_changes)
SELECT d.batch_id,
       count(*) AS rows,
       any_value(r.raw_rows) - count(*) AS replayed_rows,
       count(*) FILTER (WHERE cdc_action = 'INSERT' AND NOT is_update) AS inserts,
       count(*) FILTER (WHERE cdc_action = 'INSERT' AND is_update) AS updates,
       count(*) FILTER (WHERE cdc_action = 'DELETE' AND is_update) AS update_preimages,
       count(*) FILTER (WHERE cdc_action = 'DELETE' AND NOT is_update) AS deletes,
       count(DISTINCT station_id) AS stations,
       min(captured_at) AS first_captured_at,
       max(captured_at) AS last_captured_at
FROM d JOIN (SELECT batch_id, count(*) AS raw_rows FROM station_changes GROUP BY batch_id) r USING (batch_id)
GROUP BY d.batch_id

-- Bronze station check suite for run "adhoc" over live current-state rows.
WITH RECURSIVE c AS (
    SELECT DISTINCT * FROM station_changes
),
o AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY change_id) AS k FROM c
),
r AS (
    SELECT station_id, 0::BIGINT AS k, NULL::BIGINT AS batch_id, NULL::BIGINT AS change_id,
           false AS present, false AS is_deleted,
           NULL::VARCHAR AS station_name,
           NULL::VARCHAR AS city,
           NULL::VARCHAR AS county,
           NULL::VARCHAR AS state,
           NULL::VARCHAR AS zip_code,
           NULL::VARCHAR AS connector_type,
           NULL::BIGINT AS power_level_kw,
           NULL::VARCHAR AS network,
           NULL::BIGINT AS num_ports,
           NULL::VARCHAR AS status,
           NULL::DECIMAL(10, 6) AS latitude,
           NULL::DECIMAL(10, 6) AS longitude,
           NULL::TIMESTAMP AS last_updated,
           NULL::TIMESTAMP AS merged_at
    FROM (SELECT DISTINCT station_id FROM o)
    UNION ALL
    SELECT r.station_id, r.k + 1, o.batch_id, o.change_id,
           r.present OR o.cdc_action = 'INSERT',
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN false WHEN (r.present AND o.cdc_action = 'DELETE' AND NOT o.is_update) THEN true ELSE r.is_deleted END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.station_name ELSE r.station_name END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.city ELSE r.city END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.county ELSE r.county END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.state ELSE r.state END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.zip_code ELSE r.zip_code END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.connector_type ELSE r.connector_type END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.power_level_kw ELSE r.power_level_kw END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.network ELSE r.network END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.num_ports ELSE r.num_ports END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.status ELSE r.status END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.latitude ELSE r.latitude END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.longitude ELSE r.longitude END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) THEN o.last_updated ELSE r.last_updated END,
           CASE WHEN ((NOT r.present AND o.cdc_action = 'INSERT') OR (r.present AND o.cdc_action = 'INSERT' AND o.is_update)) OR (r.present AND o.cdc_action = 'DELETE' AND NOT o.is_update) THEN o.captured_at ELSE r.merged_at END
    FROM r JOIN o ON o.station_id = r.station_id AND o.k = r.k + 1
),
cur AS (
    SELECT station_id, station_name, city, county, state, zip_code, connector_type, power_level_kw, network, num_ports, status, latitude, longitude, last_updated, merged_at, is_deleted
FROM r
WHERE present AND k = (SELECT max(k) FROM r AS r2 WHERE r2.station_id = r.station_id)
),
counts AS (
    SELECT count(*) FILTER (WHERE NOT is_deleted) AS n,
           count(*) FILTER (WHERE is_deleted) AS soft_deleted,
           count(*) FILTER (WHERE NOT is_deleted AND station_id IS NULL) AS nulls,
           count(*) FILTER (WHERE NOT is_deleted AND (power_level_kw < 1 OR power_level_kw > 500)) AS out_of_range,
           max(merged_at) AS now
    FROM cur
),
d AS (SELECT count(*) AS groups FROM (SELECT station_id FROM cur WHERE NOT is_deleted AND station_id IS NOT NULL
                                      GROUP BY station_id HAVING count(*) > 1)),
s AS (SELECT count(*) AS raw_count FROM station_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM station_snapshots)),
results AS (
SELECT 'NULL_STATION_ID' AS check_name, 'NULL_CHECK' AS check_type, n AS rows_checked, nulls AS rows_failed,
       100::DECIMAL(5, 2) AS pass_rate, CASE WHEN nulls = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       100::DECIMAL(5, 2) AS threshold, now AS checked_at,
       '{"column":"STATION_ID","null_count":' || nulls || '}' AS details
FROM counts
UNION ALL
SELECT 'DUPLICATE_STATION_ID', 'DUPLICATE_CHECK', n, groups, NULL, CASE WHEN groups = 0 THEN 'PASS' ELSE 'FAIL' END,
       0::DECIMAL(5, 2), now, '{"duplicate_groups":' || groups || '}'
FROM counts, d
UNION ALL
SELECT 'RANGE_POWER_LEVEL_KW', 'RANGE_CHECK', n, out_of_range,
       CASE WHEN n = 0 THEN 100.00 ELSE (((2 * ((n) - (out_of_range)) * 100 * 100 + (n)) // (2 * (n))) / 100.0)::DECIMAL(5, 2) END::DECIMAL(5, 2),
       CASE WHEN out_of_range = 0 THEN 'PASS' ELSE 'WARN' END, 100::DECIMAL(5, 2), now,
       '{"column":"POWER_LEVEL_KW","valid_range":"1-500","out_of_range":' || out_of_range || '}'
FROM counts
UNION ALL
SELECT 'ROW_COUNT_RAW_VS_BRONZE_PG', 'ROW_COUNT_MATCH', n, abs(raw_count - n), NULL,
       CASE WHEN raw_count = n THEN 'PASS' ELSE 'WARN' END, 0::DECIMAL(5, 2), now,
       '{"raw_count":' || raw_count || ',"bronze_active":' || n || ',"soft_deleted":' || soft_deleted ||
       ',"difference":' || (raw_count - n) || '}'
FROM counts, s
)
SELECT md5('adhoc' || chr(1) || check_name) AS dq_id, 'adhoc' AS run_id, check_name,
       'PG_BRONZE.PG_CHARGING_STATIONS' AS table_name, 'BRONZE' AS layer, check_type, rows_checked, rows_failed,
       pass_rate, status, threshold, checked_at, details
FROM results

-- Silver station states outside the accepted codes, with station counts.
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
silver_st AS (
    SELECT station_id, trim(station_name, ' ') AS station_name,
           trim(array_to_string(list_transform(
           regexp_extract_all(lower(trim(city, ' ')), '[^\p{L}\p{Nd}'']+|[\p{L}\p{Nd}'']+'),
           lambda t: upper(t[1]) || t[2:]), ''), ' ') AS city,
           trim(upper(county), ' ') AS county, upper(state) AS state, trim(zip_code, ' ') AS zip_code,
           upper(connector_type) AS connector_type, power_level_kw, trim(network, ' ') AS network,
           num_ports, upper(status) AS station_status, latitude, longitude, last_updated, merged_at
    FROM cur
    WHERE NOT is_deleted AND station_id IS NOT NULL AND power_level_kw BETWEEN 1 AND 500
)
SELECT state, count(*) AS stations FROM silver_st
WHERE state IS NOT NULL AND state NOT IN ('AZ', 'CA', 'CO', 'FL', 'IL', 'KS', 'MA', 'NV', 'NY', 'OR', 'TX', 'WA')
GROUP BY state

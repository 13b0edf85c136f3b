-- Coverage per county, computed anew for the end of every month.
WITH h AS (
-- Every applied station change as a version with its validity period.
WITH c AS (
    SELECT DISTINCT * FROM station_changes WHERE NOT (cdc_action = 'DELETE' AND is_update)
),
f AS (
    SELECT *, min(CASE WHEN cdc_action = 'INSERT' THEN change_id END) OVER (PARTITION BY station_id) AS first_insert FROM c
),
a AS (
    SELECT * FROM f
    WHERE change_id = first_insert OR (change_id > first_insert AND (is_update OR cdc_action = 'DELETE'))
),
n AS (
    SELECT station_id, row_number() OVER w AS version, change_id,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := station_name) END IGNORE NULLS) OVER w AS station_name,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := city) END IGNORE NULLS) OVER w AS city,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := county) END IGNORE NULLS) OVER w AS county,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := state) END IGNORE NULLS) OVER w AS state,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := zip_code) END IGNORE NULLS) OVER w AS zip_code,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := connector_type) END IGNORE NULLS) OVER w AS connector_type,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := power_level_kw) END IGNORE NULLS) OVER w AS power_level_kw,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := network) END IGNORE NULLS) OVER w AS network,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := num_ports) END IGNORE NULLS) OVER w AS num_ports,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := status) END IGNORE NULLS) OVER w AS status,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := latitude) END IGNORE NULLS) OVER w AS latitude,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := longitude) END IGNORE NULLS) OVER w AS longitude,
       last_value(CASE WHEN cdc_action = 'INSERT' THEN struct_pack(v := last_updated) END IGNORE NULLS) OVER w AS last_updated,
       cdc_action = 'DELETE' AS is_deleted, captured_at AS valid_from, lead(captured_at) OVER w AS valid_to,
       lead(change_id) OVER w IS NULL AS is_current
    FROM a WINDOW w AS (PARTITION BY station_id ORDER BY change_id)
)
SELECT station_id, version, change_id, station_name.v AS station_name, city.v AS city, county.v AS county, state.v AS state, zip_code.v AS zip_code, connector_type.v AS connector_type, power_level_kw.v AS power_level_kw, network.v AS network, num_ports.v AS num_ports, status.v AS status, latitude.v AS latitude, longitude.v AS longitude, last_updated.v AS last_updated, is_deleted, valid_from, valid_to, is_current
FROM n
),
months AS (
    SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS month FROM ev_raw_records WHERE loaded_at IS NOT NULL
),
r AS (
    SELECT m.month, json_extract_string(raw_data, '$[8]') AS vin_key, json_extract_string(raw_data, '$[13]') AS year_key,
           upper(json_extract_string(raw_data, '$[11]')) AS state, upper(trim(json_extract_string(raw_data, '$[9]'), ' ')) AS county,
           loaded_at, source_file_name, source_file_row
    FROM ev_raw_records, months m
    WHERE json_array_length(raw_data) >= 9
      AND (loaded_at < m.month + INTERVAL 1 MONTH OR (loaded_at IS NULL AND m.month = (SELECT max(month) FROM months)))
),
v AS (
    SELECT *, row_number() OVER (PARTITION BY month, vin_key, year_key
        ORDER BY (loaded_at IS NULL) DESC, loaded_at DESC, source_file_name DESC, source_file_row DESC,
                 state DESC NULLS LAST, county DESC NULLS LAST) AS place FROM r  -- equal positions are interchangeable
),
evs AS (SELECT month, state, county, count(*) AS total_evs FROM v WHERE place = 1 GROUP BY ALL),
s AS (
    SELECT m.month, h.*, row_number() OVER (PARTITION BY m.month, station_id ORDER BY version DESC) AS place
    FROM h, months m WHERE valid_from < m.month + INTERVAL 1 MONTH
),
st AS (
    SELECT month, upper(state) AS state, trim(upper(county), ' ') AS county, count(*) AS stations, coalesce(sum(num_ports), 0) AS ports
    FROM s WHERE place = 1 AND NOT is_deleted AND station_id IS NOT NULL AND power_level_kw BETWEEN 1 AND 500 GROUP BY ALL
)
SELECT evs.month, evs.state, evs.county, total_evs, coalesce(stations, 0) AS stations, coalesce(ports, 0) AS ports,
       CASE WHEN ports > 0 THEN total_evs / ports END AS evs_per_port
FROM evs LEFT JOIN st ON evs.month = st.month AND evs.state = st.state AND evs.county = st.county

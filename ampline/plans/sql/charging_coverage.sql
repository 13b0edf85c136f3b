-- Coverage per city over the row-level join, ports counted once per joined row.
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
),
dim AS (
    SELECT station_id, station_name, city, county, state, zip_code, connector_type, power_level_kw, network,
           num_ports, station_status, latitude, longitude,
           CASE WHEN power_level_kw >= 150 THEN 'DC Fast Charging'
                WHEN power_level_kw >= 20 THEN 'Level 2 Fast'
                ELSE 'Level 2 Standard' END AS charging_tier,
           merged_at AS last_updated_at
    FROM silver_st
),
silver AS (
WITH rec AS (
    SELECT raw_data, source_file_name, source_file_row, loaded_at,
           json_extract_string(raw_data, '$[8]') AS vin_key,
           json_extract_string(raw_data, '$[13]') AS year_key
    FROM ev_raw_records
    WHERE json_array_length(raw_data) >= 9
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY vin_key, year_key
        ORDER BY (loaded_at IS NULL) DESC, loaded_at DESC, source_file_name DESC, source_file_row DESC
    ) AS rn
    FROM rec
),
f AS (
    SELECT json_extract_string(raw_data, '$[8]') AS vin,
           json_extract_string(raw_data, '$[9]') AS county,
           json_extract_string(raw_data, '$[10]') AS city,
           json_extract_string(raw_data, '$[11]') AS state,
           json_extract_string(raw_data, '$[12]') AS zip_code,
           TRY_CAST(TRY_CAST(json_extract_string(raw_data, '$[13]') AS DECIMAL(38, 0)) AS BIGINT) AS model_year,
           json_extract_string(raw_data, '$[14]') AS make,
           json_extract_string(raw_data, '$[15]') AS model,
           json_extract_string(raw_data, '$[16]') AS ev_type,
           json_extract_string(raw_data, '$[17]') AS cafv_eligibility,
           TRY_CAST(TRY_CAST(json_extract_string(raw_data, '$[18]') AS DECIMAL(38, 0)) AS BIGINT) AS electric_range,
           TRY_CAST(TRY_CAST(json_extract_string(raw_data, '$[19]') AS DECIMAL(38, 0)) AS BIGINT) AS base_msrp,
           TRY_CAST(TRY_CAST(json_extract_string(raw_data, '$[20]') AS DECIMAL(38, 0)) AS BIGINT) AS legislative_district,
           json_extract_string(raw_data, '$[21]') AS dol_vehicle_id,
           json_extract_string(raw_data, '$[22]') AS vehicle_location,
           json_extract_string(raw_data, '$[23]') AS electric_utility,
           json_extract_string(raw_data, '$[24]') AS census_tract,
           source_file_name, loaded_at
    FROM ranked WHERE rn = 1
)
SELECT vin,
       upper(trim(county, ' ')) AS county,
       array_to_string(list_transform(
           regexp_extract_all(lower(trim(city, ' ')), '[^\p{L}\p{Nd}'']+|[\p{L}\p{Nd}'']+'),
           lambda t: upper(t[1]) || t[2:]), '') AS city,
       upper(state) AS state,
       zip_code, model_year,
       upper(trim(make, ' ')) AS make,
       upper(trim(model, ' ')) AS model,
       ev_type, cafv_eligibility,
       nullif(electric_range, 0) AS electric_range,
       nullif(base_msrp, 0) AS base_msrp,
       legislative_district, dol_vehicle_id, vehicle_location, electric_utility, census_tract,
       source_file_name, loaded_at
FROM f
),
fact AS (
SELECT vin, dol_vehicle_id, make, model, model_year, ev_type, cafv_eligibility, electric_range,
       base_msrp, city, county, state, zip_code, legislative_district, electric_utility, census_tract,
       vehicle_location,
       CASE WHEN ev_type = 'Battery Electric Vehicle (BEV)' THEN 'BEV' ELSE 'PHEV' END AS ev_type_short,
       coalesce(contains(cafv_eligibility, 'Eligible'), false) AS is_cafv_eligible,
       loaded_at AS registered_at
FROM silver
),
j AS (
    SELECT f.state, f.county, f.city, f.vin, d.station_id, d.num_ports, d.power_level_kw, d.network
    FROM fact f LEFT JOIN dim d ON upper(f.city) = upper(d.city) AND f.state = d.state
),
ports AS (
    SELECT state, county, city, sum(num_ports)::BIGINT AS total_charging_ports
    FROM j GROUP BY state, county, city
),
g AS (
    SELECT state, county, city,
           count(DISTINCT vin) AS total_evs,
           count(DISTINCT station_id) AS charging_stations,
           max(power_level_kw) AS max_power_kw,
           coalesce(list_sort(list(DISTINCT network) FILTER (WHERE network IS NOT NULL)), []::VARCHAR[]) AS networks_available
    FROM j GROUP BY state, county, city
),
x AS (
    SELECT g.*, p.total_charging_ports FROM g
    LEFT JOIN ports p ON p.state IS NOT DISTINCT FROM g.state AND p.county IS NOT DISTINCT FROM g.county
                 AND p.city IS NOT DISTINCT FROM g.city
)
SELECT state, county, city, total_evs, charging_stations, total_charging_ports,
       ((2 * (total_evs) * 10 + (greatest(charging_stations, 1))) // (2 * (greatest(charging_stations, 1)))) / 10.0 AS evs_per_station,
       CASE WHEN total_charging_ports IS NULL THEN NULL
            ELSE ((2 * (total_evs) * 10 + (greatest(total_charging_ports, 1))) // (2 * (greatest(total_charging_ports, 1)))) / 10.0 END AS evs_per_port,
       max_power_kw, networks_available,
       CASE WHEN charging_stations = 0 THEN 'No Coverage'
            WHEN total_charging_ports IS NULL THEN 'Well-served'
            WHEN total_evs / greatest(total_charging_ports, 1) > 50 THEN 'Under-served'
            WHEN total_evs / greatest(total_charging_ports, 1) > 20 THEN 'Moderate'
            ELSE 'Well-served' END AS coverage_status
FROM x

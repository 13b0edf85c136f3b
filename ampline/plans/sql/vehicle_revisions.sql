-- Raw (VIN, model-year) groups with differing records, and the fields that changed.
WITH k AS (
    SELECT json_extract_string(raw_data, '$[8]') AS vin, json_extract_string(raw_data, '$[13]') AS model_year,
           raw_data, source_file_name, loaded_at
    FROM ev_raw_records WHERE json_array_length(raw_data) >= 9
),
counts AS (
    SELECT vin, model_year, count(DISTINCT raw_data) AS revisions,
           count(DISTINCT (source_file_name, loaded_at)) AS loads
    FROM k GROUP BY vin, model_year HAVING count(DISTINCT raw_data) > 1
),
texts AS (SELECT DISTINCT vin, model_year, raw_data FROM k),
f AS (
    SELECT vin, model_year,
           json_extract_string(raw_data, '$[9]') AS county,
           json_extract_string(raw_data, '$[10]') AS city,
           json_extract_string(raw_data, '$[11]') AS state,
           json_extract_string(raw_data, '$[12]') AS zip_code,
           json_extract_string(raw_data, '$[13]') AS model_year,
           json_extract_string(raw_data, '$[14]') AS make,
           json_extract_string(raw_data, '$[15]') AS model,
           json_extract_string(raw_data, '$[16]') AS ev_type,
           json_extract_string(raw_data, '$[17]') AS cafv_eligibility,
           json_extract_string(raw_data, '$[18]') AS electric_range,
           json_extract_string(raw_data, '$[19]') AS base_msrp,
           json_extract_string(raw_data, '$[20]') AS legislative_district,
           json_extract_string(raw_data, '$[21]') AS dol_vehicle_id,
           json_extract_string(raw_data, '$[22]') AS vehicle_location,
           json_extract_string(raw_data, '$[23]') AS electric_utility,
           json_extract_string(raw_data, '$[24]') AS census_tract
    FROM texts
),
changed AS (
    SELECT vin, model_year, list_filter([
           CASE WHEN count(DISTINCT base_msrp) > 1 OR (count(base_msrp) > 0 AND count(base_msrp) < count(*)) THEN 'base_msrp' END,
           CASE WHEN count(DISTINCT cafv_eligibility) > 1 OR (count(cafv_eligibility) > 0 AND count(cafv_eligibility) < count(*)) THEN 'cafv_eligibility' END,
           CASE WHEN count(DISTINCT census_tract) > 1 OR (count(census_tract) > 0 AND count(census_tract) < count(*)) THEN 'census_tract' END,
           CASE WHEN count(DISTINCT city) > 1 OR (count(city) > 0 AND count(city) < count(*)) THEN 'city' END,
           CASE WHEN count(DISTINCT county) > 1 OR (count(county) > 0 AND count(county) < count(*)) THEN 'county' END,
           CASE WHEN count(DISTINCT dol_vehicle_id) > 1 OR (count(dol_vehicle_id) > 0 AND count(dol_vehicle_id) < count(*)) THEN 'dol_vehicle_id' END,
           CASE WHEN count(DISTINCT electric_range) > 1 OR (count(electric_range) > 0 AND count(electric_range) < count(*)) THEN 'electric_range' END,
           CASE WHEN count(DISTINCT electric_utility) > 1 OR (count(electric_utility) > 0 AND count(electric_utility) < count(*)) THEN 'electric_utility' END,
           CASE WHEN count(DISTINCT ev_type) > 1 OR (count(ev_type) > 0 AND count(ev_type) < count(*)) THEN 'ev_type' END,
           CASE WHEN count(DISTINCT legislative_district) > 1 OR (count(legislative_district) > 0 AND count(legislative_district) < count(*)) THEN 'legislative_district' END,
           CASE WHEN count(DISTINCT make) > 1 OR (count(make) > 0 AND count(make) < count(*)) THEN 'make' END,
           CASE WHEN count(DISTINCT model) > 1 OR (count(model) > 0 AND count(model) < count(*)) THEN 'model' END,
           CASE WHEN count(DISTINCT model_year) > 1 OR (count(model_year) > 0 AND count(model_year) < count(*)) THEN 'model_year' END,
           CASE WHEN count(DISTINCT state) > 1 OR (count(state) > 0 AND count(state) < count(*)) THEN 'state' END,
           CASE WHEN count(DISTINCT vehicle_location) > 1 OR (count(vehicle_location) > 0 AND count(vehicle_location) < count(*)) THEN 'vehicle_location' END,
           CASE WHEN count(DISTINCT zip_code) > 1 OR (count(zip_code) > 0 AND count(zip_code) < count(*)) THEN 'zip_code' END
           ], lambda x: x IS NOT NULL) AS changed_fields
    FROM f GROUP BY vin, model_year
)
SELECT c.vin, c.model_year, c.revisions, c.loads, ch.changed_fields
FROM counts c JOIN changed ch ON c.vin IS NOT DISTINCT FROM ch.vin AND c.model_year IS NOT DISTINCT FROM ch.model_year

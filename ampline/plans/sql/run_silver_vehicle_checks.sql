-- Silver vehicle check suite for run "adhoc", as of the latest raw load.
WITH silver AS (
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
c AS (
    SELECT count(*) AS s,
           count(*) FILTER (WHERE vin IS NULL) AS f_vin,
           count(*) FILTER (WHERE state IS NULL) AS f_state,
           count(*) FILTER (WHERE model_year < 1900 OR model_year > 2030) AS f_year,
           count(*) FILTER (WHERE electric_range < 0 OR electric_range > 1000) AS f_range
    FROM silver
),
b AS (SELECT count(*) AS bronze, max(loaded_at) AS now FROM ev_raw_records),
r AS (
    SELECT 'NULL_VIN_SILVER' AS check_name, 'NULL_CHECK' AS check_type, f_vin AS failed, 'FAIL' AS on_fail, 'VIN' AS label FROM c
    UNION ALL SELECT 'NULL_STATE_SILVER', 'NULL_CHECK', f_state, 'WARN', 'STATE' FROM c
    UNION ALL SELECT 'RANGE_MODEL_YEAR', 'RANGE_CHECK', f_year, 'WARN', 'MODEL_YEAR' FROM c
    UNION ALL SELECT 'RANGE_ELECTRIC_RANGE', 'RANGE_CHECK', f_range, 'WARN', 'ELECTRIC_RANGE' FROM c
)
SELECT md5('adhoc' || chr(1) || check_name) AS dq_id, 'adhoc' AS run_id, check_name,
       'SILVER.CLEAN_EV_POPULATION' AS table_name, 'SILVER' AS layer, check_type, s AS rows_checked, failed AS rows_failed,
       CASE WHEN (s) = 0 THEN 100.00 ELSE (((2 * ((s) - (failed)) * 100 * 100 + (s)) // (2 * (s))) / 100.0) END::DECIMAL(5, 2) AS pass_rate,
       CASE WHEN failed = 0 THEN 'PASS' ELSE on_fail END AS status, 100::DECIMAL(5, 2) AS threshold, now AS checked_at,
       '{"column":"' || label || '","failed":' || failed || '}' AS details
FROM r, c, b
UNION ALL
SELECT md5('adhoc' || chr(1) || 'ROW_COUNT_SILVER_VS_BRONZE'), 'adhoc', 'ROW_COUNT_SILVER_VS_BRONZE',
       'SILVER.CLEAN_EV_POPULATION', 'SILVER', 'ROW_COUNT_MATCH', s, greatest(s - bronze, 0), NULL,
       CASE WHEN s > bronze THEN 'FAIL' ELSE 'PASS' END, 0::DECIMAL(5, 2), now,
       '{"silver":' || s || ',"bronze":' || bronze || '}'
FROM c, b

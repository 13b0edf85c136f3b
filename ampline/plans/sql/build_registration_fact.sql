-- Gold registration fact.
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
)
SELECT vin, dol_vehicle_id, make, model, model_year, ev_type, cafv_eligibility, electric_range,
       base_msrp, city, county, state, zip_code, legislative_district, electric_utility, census_tract,
       vehicle_location,
       CASE WHEN ev_type = 'Battery Electric Vehicle (BEV)' THEN 'BEV' ELSE 'PHEV' END AS ev_type_short,
       coalesce(contains(cafv_eligibility, 'Eligible'), false) AS is_cafv_eligible,
       loaded_at AS registered_at
FROM silver

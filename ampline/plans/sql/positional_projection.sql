-- Typed Bronze view: positions 8 to 24 bound to typed columns, every row kept.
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
       json_array_length(raw_data)::BIGINT AS width,
       source_file_name, source_file_row, loaded_at
FROM ev_raw_records

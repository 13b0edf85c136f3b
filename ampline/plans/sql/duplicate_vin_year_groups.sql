-- Raw (VIN, model-year) texts held by two or more raw records.
SELECT json_extract_string(raw_data, '$[8]') AS vin,
       json_extract_string(raw_data, '$[13]') AS model_year,
       count(*) AS records,
       count(DISTINCT source_file_name) AS files,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM ev_raw_records
WHERE json_array_length(raw_data) >= 9
GROUP BY 1, 2
HAVING count(*) > 1

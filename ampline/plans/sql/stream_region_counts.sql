-- Raw records per normalised state, county and city.
SELECT upper(json_extract_string(raw_data, '$[11]')) AS state,
       upper(trim(json_extract_string(raw_data, '$[9]'), ' ')) AS county,
       array_to_string(list_transform(
           regexp_extract_all(lower(trim(json_extract_string(raw_data, '$[10]'), ' ')), '[^\p{L}\p{Nd}'']+|[\p{L}\p{Nd}'']+'),
           lambda t: upper(t[1]) || t[2:]), '') AS city,
       count(*) AS records, max(loaded_at) AS last_loaded_at
FROM ev_raw_records
WHERE json_array_length(raw_data) >= 9
GROUP BY ALL

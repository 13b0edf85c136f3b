-- Raw city spellings with their cleaned form and frequency.
SELECT raw_city, array_to_string(list_transform(
           regexp_extract_all(lower(trim(raw_city, ' ')), '[^\p{L}\p{Nd}'']+|[\p{L}\p{Nd}'']+'),
           lambda t: upper(t[1]) || t[2:]), '') AS clean_city, count(*) AS records
FROM (SELECT json_extract_string(raw_data, '$[10]') AS raw_city FROM ev_raw_records
      WHERE json_array_length(raw_data) >= 11)
WHERE raw_city IS NOT NULL
GROUP BY raw_city

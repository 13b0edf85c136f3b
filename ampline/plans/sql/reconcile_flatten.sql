-- Staged records against raw rows, as one check result with its counts.
WITH firsts AS (
    SELECT source_file_name, arg_min(raw_file, (loaded_at IS NULL, loaded_at)) AS raw_file
    FROM ev_landing_docs GROUP BY source_file_name
),
docs AS (
    SELECT unnest(CASE WHEN regexp_matches(raw_file, '^\s*\[') THEN json_extract(raw_file, '$[*]')
                       ELSE [raw_file::JSON] END) AS doc
    FROM firsts
),
staged AS (
    SELECT coalesce(sum(coalesce(json_array_length(json_extract(doc, '$.data')), 0)), 0)::BIGINT AS staging_expected
    FROM docs
),
keyed AS (
    SELECT json_array_length(raw_data) AS w,
           json_extract_string(raw_data, '$[8]') AS vin_key,
           json_extract_string(raw_data, '$[13]') AS year_key,
           json_extract_string(raw_data, '$[14]') AS make,
           loaded_at
    FROM ev_raw_records
),
counts AS (
    SELECT count(*) AS t,
           count(*) FILTER (WHERE w < 9 OR vin_key = '') AS vin_f,
           count(*) FILTER (WHERE w < 15 OR make = '') AS make_f,
           max(loaded_at) AS now
    FROM keyed
),
dups AS (
    SELECT count(*) AS groups FROM (
        SELECT vin_key, year_key FROM keyed WHERE w >= 9 GROUP BY ALL HAVING count(*) > 1)
)
SELECT check_name, table_name, layer, check_type, rows_checked, rows_failed, pass_rate, status, threshold, checked_at,
       staging_expected, t AS bronze_actual, staging_expected - t AS difference, details
FROM (
SELECT 'ROW_COUNT_STAGING_VS_BRONZE' AS check_name, 'BRONZE.RAW_EV_POPULATION' AS table_name, 'BRONZE' AS layer,
       'ROW_COUNT_MATCH' AS check_type, t AS rows_checked, abs(staging_expected - t) AS rows_failed,
       NULL::DECIMAL(5, 2) AS pass_rate,
       CASE WHEN staging_expected = t OR staging_expected = 0 THEN 'PASS' ELSE 'WARN' END AS status,
       0::DECIMAL(5, 2) AS threshold, now AS checked_at,
       '{"staging_expected":' || staging_expected || ',"bronze_actual":' || t || ',"difference":' || (staging_expected - t) || '}' AS details, staging_expected, t
FROM counts, staged
)

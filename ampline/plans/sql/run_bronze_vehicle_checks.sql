-- Bronze vehicle check suite for run "adhoc", checked as of the latest load.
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
),
r AS (
SELECT 'NULL_VIN_CHECK' AS check_name, 'BRONZE.RAW_EV_POPULATION' AS table_name, 'BRONZE' AS layer, 'NULL_CHECK' AS check_type,
       t AS rows_checked, vin_f AS rows_failed, CASE WHEN t = 0 THEN 100.00 ELSE (((2 * ((t) - (vin_f)) * 100 * 100 + (t)) // (2 * (t))) / 100.0)::DECIMAL(5, 2) END::DECIMAL(5, 2) AS pass_rate,
       CASE WHEN vin_f = 0 THEN 'PASS' ELSE 'WARN' END AS status, 100::DECIMAL(5, 2) AS threshold, now AS checked_at,
       '{"column":"VIN","null_count":' || vin_f || ',"total_rows":' || t || '}' AS details
FROM counts
UNION ALL
SELECT 'NULL_MAKE_CHECK', 'BRONZE.RAW_EV_POPULATION', 'BRONZE', 'NULL_CHECK', t, make_f,
       CASE WHEN t = 0 THEN 100.00 ELSE (((2 * ((t) - (make_f)) * 100 * 100 + (t)) // (2 * (t))) / 100.0)::DECIMAL(5, 2) END::DECIMAL(5, 2),
       CASE WHEN CASE WHEN t = 0 THEN 100.00 ELSE (((2 * ((t) - (make_f)) * 100 * 100 + (t)) // (2 * (t))) / 100.0)::DECIMAL(5, 2) END >= 95 THEN 'PASS'
            WHEN CASE WHEN t = 0 THEN 100.00 ELSE (((2 * ((t) - (make_f)) * 100 * 100 + (t)) // (2 * (t))) / 100.0)::DECIMAL(5, 2) END >= 90 THEN 'WARN' ELSE 'FAIL' END,
       95::DECIMAL(5, 2), now,
       '{"column":"MAKE","null_count":' || make_f || ',"total_rows":' || t || '}'
FROM counts
UNION ALL
SELECT 'DUPLICATE_VIN_YEAR', 'BRONZE.RAW_EV_POPULATION', 'BRONZE', 'DUPLICATE_CHECK', t, groups, NULL::DECIMAL(5, 2),
       CASE WHEN groups = 0 THEN 'PASS' ELSE 'WARN' END, 0::DECIMAL(5, 2), now,
       '{"duplicate_groups":' || groups || '}'
FROM counts, dups
UNION ALL
SELECT 'ROW_COUNT_STAGING_VS_BRONZE' AS check_name, 'BRONZE.RAW_EV_POPULATION' AS table_name, 'BRONZE' AS layer,
       'ROW_COUNT_MATCH' AS check_type, t AS rows_checked, abs(staging_expected - t) AS rows_failed,
       NULL::DECIMAL(5, 2) AS pass_rate,
       CASE WHEN staging_expected = t OR staging_expected = 0 THEN 'PASS' ELSE 'WARN' END AS status,
       0::DECIMAL(5, 2) AS threshold, now AS checked_at,
       '{"staging_expected":' || staging_expected || ',"bronze_actual":' || t || ',"difference":' || (staging_expected - t) || '}' AS details
FROM counts, staged
)
SELECT md5('adhoc' || chr(1) || check_name) AS dq_id, 'adhoc' AS run_id, check_name, table_name, layer, check_type,
       rows_checked, rows_failed, pass_rate, status, threshold, checked_at, details
FROM r

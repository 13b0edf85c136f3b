-- What became of each load's raw records, by ranking every single record.
WITH r AS (
    SELECT *, json_array_length(raw_data) AS width, json_extract_string(raw_data, '$[8]') AS vin_key,
           json_extract_string(raw_data, '$[13]') AS year_key, json_extract_string(raw_data, '$[14]') AS make_key
    FROM ev_raw_records
),
k AS (
    SELECT *, row_number() OVER w AS place, first_value(struct_pack(f := source_file_name, l := loaded_at)) OVER w AS kept
    FROM r WINDOW w AS (PARTITION BY width >= 9, vin_key, year_key
                        ORDER BY (loaded_at IS NULL) DESC, loaded_at DESC, source_file_name DESC, source_file_row DESC)
)
SELECT source_file_name, loaded_at, count(*) AS records,
       count(*) FILTER (width < 9) AS too_short,
       count(*) FILTER (width >= 9 AND place = 1) AS in_silver,
       count(*) FILTER (width >= 9 AND place > 1 AND kept.f = source_file_name AND kept.l IS NOT DISTINCT FROM loaded_at) AS replaced_in_load,
       count(*) FILTER (width >= 9 AND place > 1 AND NOT (kept.f = source_file_name AND kept.l IS NOT DISTINCT FROM loaded_at)) AS replaced_by_other_load,
       count(*) FILTER (width <= 8 OR vin_key = '' OR width <= 14 OR make_key = '') AS quarantined
FROM k GROUP BY source_file_name, loaded_at

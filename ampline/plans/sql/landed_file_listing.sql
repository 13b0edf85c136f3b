-- One row per landed file name: deliveries, timing, compression, size and shape.
SELECT source_file_name,
       count(*) AS deliveries,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       ends_with(source_file_name, '.gz') AS gzip,
       arg_min(octet_length(raw_file::BLOB), (loaded_at IS NULL, loaded_at))::BIGINT AS bytes,
       arg_min(regexp_matches(raw_file, '^\s*\['), (loaded_at IS NULL, loaded_at)) AS root_array
FROM ev_landing_docs
GROUP BY source_file_name

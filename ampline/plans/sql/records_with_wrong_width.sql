-- Raw records whose array width is not 25, per file and width.
SELECT source_file_name, json_array_length(raw_data)::BIGINT AS width, count(*) AS records,
       min(source_file_row) AS first_row, max(source_file_row) AS last_row
FROM ev_raw_records
WHERE json_array_length(raw_data) <> 25
GROUP BY 1, 2

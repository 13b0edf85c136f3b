-- Loads more than 30 days after the date of their landing folder.
WITH d AS (
    SELECT source_file_name, loaded_at,
           TRY_CAST(regexp_extract(source_file_name, '(^|/)(\d{4})/(\d{2})/(\d{2})(/|$)', 2) || '-' ||
                    regexp_extract(source_file_name, '(^|/)(\d{4})/(\d{2})/(\d{2})(/|$)', 3) || '-' ||
                    regexp_extract(source_file_name, '(^|/)(\d{4})/(\d{2})/(\d{2})(/|$)', 4) AS DATE) AS folder_date
    FROM ev_raw_records
    WHERE loaded_at IS NOT NULL AND regexp_matches(source_file_name, '(^|/)(\d{4})/(\d{2})/(\d{2})(/|$)')
)
SELECT source_file_name, folder_date, loaded_at,
       floor(epoch(loaded_at - folder_date::TIMESTAMP) / 86400)::BIGINT AS lag_days,
       count(*) AS records
FROM d
WHERE folder_date IS NOT NULL
GROUP BY source_file_name, folder_date, loaded_at
HAVING floor(epoch(loaded_at - folder_date::TIMESTAMP) / 86400) > 30

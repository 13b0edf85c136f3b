-- Open Silver dead-letter entries per check and offending value of the checked column.
WITH e AS (
    SELECT DISTINCT * FROM dlq_entries WHERE layer = 'SILVER' AND status = 'QUARANTINED'
),
c AS (
    SELECT *, CASE WHEN contains(failed_check, 'VIN') THEN 'VIN' WHEN contains(failed_check, 'STATE') THEN 'STATE'
                   WHEN contains(failed_check, 'MODEL_YEAR') THEN 'MODEL_YEAR'
                   WHEN contains(failed_check, 'ELECTRIC_RANGE') THEN 'ELECTRIC_RANGE' END AS checked_column
    FROM e
),
v AS (
    SELECT *, CASE WHEN json_type(raw_record) = 'ARRAY' THEN
                  json_extract_string(raw_record, CASE checked_column WHEN 'VIN' THEN '$[8]' WHEN 'STATE' THEN '$[11]'
                                                       WHEN 'MODEL_YEAR' THEN '$[13]' WHEN 'ELECTRIC_RANGE' THEN '$[18]' END)
              ELSE json_extract_string(raw_record, '$."' ||
                  list_filter(json_keys(raw_record), lambda k: upper(k) = checked_column)[1] || '"') END AS offending_value
    FROM c
)
SELECT failed_check, checked_column, offending_value, count(*) AS entries, count(DISTINCT raw_record) AS distinct_payloads,
       min(quarantined_at) AS oldest_quarantined_at, max(quarantined_at) AS newest_quarantined_at
FROM v GROUP BY ALL

-- Station ids held by two or more rows of one snapshot.
SELECT snapshot_at, station_id, count(*) AS occurrences, count(DISTINCT s) AS variants
FROM (SELECT snapshot_at, station_id, s FROM station_snapshots s)
GROUP BY snapshot_at, station_id
HAVING count(*) > 1

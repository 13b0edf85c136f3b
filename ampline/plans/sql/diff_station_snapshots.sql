-- Net change feed between consecutive snapshots.
WITH res AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_at, station_id
            ORDER BY last_updated DESC NULLS LAST, num_ports DESC NULLS LAST, station_name DESC NULLS LAST) AS rn
        FROM station_snapshots) WHERE rn = 1
),
times AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS prev_at
          FROM (SELECT DISTINCT snapshot_at FROM station_snapshots)),
newer AS (SELECT snapshot_at AS at, * FROM res),
older AS (SELECT t.snapshot_at AS at, r.* FROM res r JOIN times t ON t.prev_at = r.snapshot_at),
pairs AS (
    SELECT coalesce(n.at, o.at) AS snapshot_at, coalesce(n.station_id, o.station_id) AS station_id,
           n.station_id IS NOT NULL AS in_new, o.station_id IS NOT NULL AS in_old,
           (n.station_name, n.city, n.county, n.state, n.zip_code, n.connector_type, n.power_level_kw, n.network, n.num_ports, n.status, n.latitude, n.longitude, n.last_updated) IS NOT DISTINCT FROM (o.station_name, o.city, o.county, o.state, o.zip_code, o.connector_type, o.power_level_kw, o.network, o.num_ports, o.status, o.latitude, o.longitude, o.last_updated) AS same,
           n.station_name AS n_station_name, n.city AS n_city, n.county AS n_county, n.state AS n_state, n.zip_code AS n_zip_code, n.connector_type AS n_connector_type, n.power_level_kw AS n_power_level_kw, n.network AS n_network, n.num_ports AS n_num_ports, n.status AS n_status, n.latitude AS n_latitude, n.longitude AS n_longitude, n.last_updated AS n_last_updated,
           o.station_name AS o_station_name, o.city AS o_city, o.county AS o_county, o.state AS o_state, o.zip_code AS o_zip_code, o.connector_type AS o_connector_type, o.power_level_kw AS o_power_level_kw, o.network AS o_network, o.num_ports AS o_num_ports, o.status AS o_status, o.latitude AS o_latitude, o.longitude AS o_longitude, o.last_updated AS o_last_updated
    FROM newer n FULL JOIN older o ON n.at = o.at AND n.station_id = o.station_id
)
SELECT snapshot_at, 'INSERT' AS cdc_action, false AS is_update, station_id, n_station_name AS station_name, n_city AS city, n_county AS county, n_state AS state, n_zip_code AS zip_code, n_connector_type AS connector_type, n_power_level_kw AS power_level_kw, n_network AS network, n_num_ports AS num_ports, n_status AS status, n_latitude AS latitude, n_longitude AS longitude, n_last_updated AS last_updated
FROM pairs WHERE in_new AND NOT in_old
UNION ALL
SELECT snapshot_at, 'DELETE', false, station_id, o_station_name, o_city, o_county, o_state, o_zip_code, o_connector_type, o_power_level_kw, o_network, o_num_ports, o_status, o_latitude, o_longitude, o_last_updated
FROM pairs WHERE in_old AND NOT in_new
UNION ALL
SELECT snapshot_at, 'DELETE', true, station_id, o_station_name, o_city, o_county, o_state, o_zip_code, o_connector_type, o_power_level_kw, o_network, o_num_ports, o_status, o_latitude, o_longitude, o_last_updated
FROM pairs WHERE in_old AND in_new AND NOT same
UNION ALL
SELECT snapshot_at, 'INSERT', true, station_id, n_station_name, n_city, n_county, n_state, n_zip_code, n_connector_type, n_power_level_kw, n_network, n_num_ports, n_status, n_latitude, n_longitude, n_last_updated
FROM pairs WHERE in_old AND in_new AND NOT same

-- Rows of the latest snapshot that satisfy the typed station table.
SELECT station_id, station_name, city, county, state, zip_code, connector_type, power_level_kw, network, num_ports, status, latitude, longitude, last_updated
FROM station_snapshots
WHERE snapshot_at = (SELECT max(snapshot_at) FROM station_snapshots)
  AND station_name IS NOT NULL AND city IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL
  AND zip_code IS NOT NULL AND connector_type IS NOT NULL AND power_level_kw IS NOT NULL
  AND length(station_name) <= 200 AND length(city) <= 100 AND length(county) <= 100 AND length(state) <= 2
  AND length(zip_code) <= 10 AND length(connector_type) <= 50
  AND coalesce(length(network), 0) <= 100 AND coalesce(length(status), 0) <= 20

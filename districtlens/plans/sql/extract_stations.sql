-- depends: transit_stops
-- Stop columns for the 600 smallest stop ids.
SELECT stop_id, stop_name, line, borough, gtfs_latitude, gtfs_longitude
FROM transit_stops ORDER BY stop_id LIMIT 600

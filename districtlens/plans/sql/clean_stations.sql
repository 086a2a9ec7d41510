-- depends: transit_stops
-- Clean transit stops: rename, coerce coordinates, drop stops without a position.
SELECT * FROM (
    SELECT stop_id, stop_name AS name, line, borough,
        CASE WHEN regexp_full_match(trim(gtfs_latitude, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(gtfs_latitude, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(gtfs_latitude, ' ' || chr(9)) AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(trim(gtfs_longitude, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(gtfs_longitude, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(gtfs_longitude, ' ' || chr(9)) AS DOUBLE) END AS longitude
    FROM transit_stops
) WHERE latitude IS NOT NULL AND longitude IS NOT NULL

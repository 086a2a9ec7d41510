-- depends: state_plane_points, clean_stations
-- Every station at the smallest planar distance from each lot (brute force over all pairs).
WITH lots AS (SELECT CAST(id AS BIGINT) AS bbl, x_ft, y_ft FROM state_plane_points WHERE kind = 'lot'),
stops AS (
    SELECT p.id AS stop_id, s.name, p.x_ft, p.y_ft
    FROM state_plane_points p JOIN clean_stations s ON p.id = s.stop_id WHERE p.kind = 'station'
),
pairs AS (
    SELECT l.bbl, s.stop_id, s.name,
           (s.x_ft - l.x_ft) * (s.x_ft - l.x_ft) + (s.y_ft - l.y_ft) * (s.y_ft - l.y_ft) AS d2
    FROM lots l LEFT JOIN stops s ON TRUE
)
SELECT bbl, stop_id, name, sqrt(d2) AS dist_ft
FROM pairs
QUALIFY d2 IS NOT DISTINCT FROM min(d2) OVER (PARTITION BY bbl)

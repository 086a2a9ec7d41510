-- depends: clean_lots, nearest_station
-- Every clean lot once with metres to the nearest station and the 800 m flag.
WITH d AS (SELECT bbl, min(dist_ft) AS dist_ft FROM nearest_station GROUP BY bbl)
SELECT l.*, d.dist_ft * 0.3048 AS dist_to_subway_m,
       CASE WHEN d.dist_ft <= 800 / 0.3048 THEN 1 ELSE 0 END AS within_800m_subway
FROM clean_lots l LEFT JOIN d USING (bbl)

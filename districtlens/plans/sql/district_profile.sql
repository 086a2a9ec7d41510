-- depends: transit_proximity
-- Per borough and community district: means of lot measures and transit access, lot count.
SELECT borough, cd AS community_board,
       avg(lotarea) AS avg_lot_area, avg(bldgarea) AS avg_bldg_area, avg(numfloors) AS avg_floors,
       avg(building_age) AS avg_building_age, avg(is_vacant) AS pct_vacant,
       avg(assesstot) AS avg_assessed_value, avg(value_per_sqft) AS avg_value_per_sqft,
       avg(far_proxy) AS avg_far_proxy, avg(dist_to_subway_m) AS avg_dist_to_subway_m,
       avg(within_800m_subway) AS pct_within_800m_subway, CAST(count(bbl) AS BIGINT) AS num_lots
FROM transit_proximity
WHERE borough IS NOT NULL AND cd IS NOT NULL
GROUP BY ALL

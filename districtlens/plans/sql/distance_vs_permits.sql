-- depends: feature_table
-- Mean station distance against permit count for each district-year.
SELECT borough, community_board, permit_year, avg_dist_to_subway_m, total_permits
FROM feature_table WHERE avg_dist_to_subway_m IS NOT NULL AND total_permits IS NOT NULL

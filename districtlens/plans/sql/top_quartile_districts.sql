-- depends: permit_panel
-- Label district-years at or above their year's exact interpolated p75 of total_permits.
WITH t AS (
    SELECT permit_year, quantile_cont(total_permits, 0.75) AS threshold
    FROM permit_panel GROUP BY permit_year
)
SELECT p.borough, p.community_board, p.permit_year, p.total_permits,
       CASE WHEN p.total_permits >= t.threshold THEN 1 ELSE 0 END AS high_development
FROM permit_panel p LEFT JOIN t USING (permit_year)

-- depends: clean_permits
-- District-year permit counts, mean lag, growth over the previous row, three-row mean.
WITH counts AS (
    SELECT borough, community_board, permit_year,
           CAST(count(permit_type) AS BIGINT) AS total_permits,
           CAST(sum(is_new_building) AS BIGINT) AS new_buildings,
           CAST(count(*) FILTER (WHERE is_new_building = 0) AS BIGINT) AS major_alterations,
           avg(approval_lag_days) AS avg_approval_lag
    FROM clean_permits
    WHERE borough IS NOT NULL AND community_board IS NOT NULL AND permit_year IS NOT NULL
    GROUP BY ALL
)
SELECT borough, community_board, permit_year, total_permits, new_buildings, major_alterations, avg_approval_lag,
       CASE WHEN lag(total_permits) OVER w <> 0 THEN total_permits / lag(total_permits) OVER w - 1 END AS permit_growth_yoy,
       avg(total_permits) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS permits_3yr_avg
FROM counts
WINDOW w AS (PARTITION BY borough, community_board ORDER BY permit_year)

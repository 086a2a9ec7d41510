-- depends: clean_permits
-- Clean permits per normalised borough and filing year.
SELECT borough, permit_year, CAST(count(*) AS BIGINT) AS permits
FROM clean_permits WHERE borough IS NOT NULL AND permit_year IS NOT NULL
GROUP BY ALL

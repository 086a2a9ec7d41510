-- depends: clean_permits
-- Clean permits per filing year and permit type.
SELECT permit_year, permit_type, CAST(count(*) AS BIGINT) AS permits
FROM clean_permits WHERE permit_year IS NOT NULL AND permit_type IS NOT NULL
GROUP BY ALL

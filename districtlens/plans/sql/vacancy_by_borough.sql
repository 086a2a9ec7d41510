-- depends: clean_lots
-- Vacant lots per borough among clean lots.
SELECT borough, CAST(sum(is_vacant) AS BIGINT) AS vacant_count, avg(is_vacant) AS vacant_share, CAST(count(*) AS BIGINT) AS n_lots
FROM clean_lots WHERE borough IS NOT NULL GROUP BY borough

-- depends: clean_lots
-- Ten most common land-use labels among clean lots, ties by label.
SELECT landuse_desc, n_lots, CAST(row_number() OVER (ORDER BY n_lots DESC, landuse_desc) AS INTEGER) AS rank
FROM (SELECT landuse_desc, CAST(count(*) AS BIGINT) AS n_lots FROM clean_lots GROUP BY 1)
QUALIFY rank <= 10

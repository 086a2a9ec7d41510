-- depends: permit_filings, tax_lots, property_sales
-- Borough values left outside the five names after normalisation, per source.
WITH p AS (
    SELECT 'permit_filings' AS source,
        CASE upper(trim(borough, ' ' || chr(9)))
            WHEN 'MANHATTAN' THEN 'Manhattan' WHEN 'MN' THEN 'Manhattan' WHEN 'BRONX' THEN 'Bronx' WHEN 'BX' THEN 'Bronx'
            WHEN 'BROOKLYN' THEN 'Brooklyn' WHEN 'BK' THEN 'Brooklyn' WHEN 'QUEENS' THEN 'Queens' WHEN 'QN' THEN 'Queens'
            WHEN 'STATEN ISLAND' THEN 'Staten Island' WHEN 'SI' THEN 'Staten Island' ELSE borough END AS v
    FROM permit_filings
), l AS (
    SELECT 'tax_lots' AS source,
        CASE upper(trim(borough, ' ' || chr(9)))
            WHEN 'MANHATTAN' THEN 'Manhattan' WHEN 'MN' THEN 'Manhattan' WHEN 'BRONX' THEN 'Bronx' WHEN 'BX' THEN 'Bronx'
            WHEN 'BROOKLYN' THEN 'Brooklyn' WHEN 'BK' THEN 'Brooklyn' WHEN 'QUEENS' THEN 'Queens' WHEN 'QN' THEN 'Queens'
            WHEN 'STATEN ISLAND' THEN 'Staten Island' WHEN 'SI' THEN 'Staten Island' ELSE borough END AS v
    FROM tax_lots
), s AS (
    SELECT 'property_sales' AS source,
        CASE WHEN n = floor(n) AND CAST(n AS BIGINT) BETWEEN 1 AND 5 THEN
            CASE CAST(n AS BIGINT) WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn' WHEN 4 THEN 'Queens' ELSE 'Staten Island' END
        ELSE borough END AS v
    FROM (SELECT borough,
            CASE WHEN regexp_full_match(trim(borough, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(borough, ' ' || chr(9)) AS DOUBLE) END AS n
          FROM property_sales)
)
SELECT source, v AS borough_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT * FROM p UNION ALL SELECT * FROM l UNION ALL SELECT * FROM s)
WHERE v IS NOT NULL AND v NOT IN ('Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island')
GROUP BY ALL

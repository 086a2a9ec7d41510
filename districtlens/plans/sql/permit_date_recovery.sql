-- depends: permit_filings, top_quartile_districts
-- Permits and top-quartile labels per district-year, beside those after reading MM/dd/yyyy filing dates too.
WITH typed AS (
    SELECT
        record_id, bin__, permit_type,
        CASE upper(trim(borough, ' ' || chr(9)))
            WHEN 'MANHATTAN' THEN 'Manhattan' WHEN 'MN' THEN 'Manhattan'
            WHEN 'BRONX' THEN 'Bronx' WHEN 'BX' THEN 'Bronx'
            WHEN 'BROOKLYN' THEN 'Brooklyn' WHEN 'BK' THEN 'Brooklyn'
            WHEN 'QUEENS' THEN 'Queens' WHEN 'QN' THEN 'Queens'
            WHEN 'STATEN ISLAND' THEN 'Staten Island' WHEN 'SI' THEN 'Staten Island'
            ELSE borough END AS borough,
        CASE WHEN regexp_full_match(trim(community_board, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(community_board, ' ' || chr(9)) AS INTEGER) END AS community_board,
        CASE WHEN regexp_full_match(trim(filing_date, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?')
             THEN TRY_CAST(substr(trim(filing_date, ' ' || chr(9)), 1, 10) AS DATE)
             WHEN regexp_full_match(trim(filing_date, ' ' || chr(9)), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN CAST(try_strptime(trim(filing_date, ' ' || chr(9)), '%m/%d/%Y') AS DATE) END AS filed
    FROM permit_filings
    WHERE permit_type IN ('NB', 'A1') AND borough IS NOT NULL
),
kept AS (
    SELECT *, CAST(year(filed) AS INTEGER) AS permit_year FROM typed WHERE filed >= DATE '2015-01-01'
    QUALIFY row_number() OVER (PARTITION BY bin__, filed, permit_type ORDER BY record_id) = 1
),
counts AS (
    SELECT borough, community_board, permit_year, count(*) AS total_permits
    FROM kept WHERE community_board IS NOT NULL GROUP BY ALL
),
recovered AS (
    SELECT c.*, CASE WHEN total_permits >= quantile_cont(total_permits, 0.75) OVER (PARTITION BY permit_year) THEN 1 ELSE 0 END AS high
    FROM counts c
)
SELECT borough, community_board, permit_year,
       CAST(coalesce(d.total_permits, 0) AS BIGINT) AS permits_default,
       CAST(coalesce(r.total_permits, 0) AS BIGINT) AS permits_recovered,
       d.high_development AS high_default, r.high AS high_recovered
FROM top_quartile_districts d FULL JOIN recovered r USING (borough, community_board, permit_year)

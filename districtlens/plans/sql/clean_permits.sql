-- depends: permit_filings
-- Clean permit filings: extract rules (types NB/A1, filed on or after 2015-01-01),
-- drop null borough, normalise borough, derive year, month, lag and flag,
-- keep the lowest record_id per (bin, filing_date, permit_type).
WITH typed AS (
    SELECT
        record_id,
        CASE upper(trim(borough, ' ' || chr(9)))
            WHEN 'MANHATTAN' THEN 'Manhattan' WHEN 'MN' THEN 'Manhattan'
            WHEN 'BRONX' THEN 'Bronx' WHEN 'BX' THEN 'Bronx'
            WHEN 'BROOKLYN' THEN 'Brooklyn' WHEN 'BK' THEN 'Brooklyn'
            WHEN 'QUEENS' THEN 'Queens' WHEN 'QN' THEN 'Queens'
            WHEN 'STATEN ISLAND' THEN 'Staten Island' WHEN 'SI' THEN 'Staten Island'
            ELSE borough END AS borough,
        bin__ AS bin,
        CASE WHEN regexp_full_match(trim(block, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(block, ' ' || chr(9)) AS BIGINT) END AS block,
        CASE WHEN regexp_full_match(trim(lot, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(lot, ' ' || chr(9)) AS BIGINT) END AS lot,
        CASE WHEN regexp_full_match(trim(community_board, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(community_board, ' ' || chr(9)) AS INTEGER) END AS community_board,
        CASE WHEN regexp_full_match(trim(filing_date, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?')
             THEN CAST(TRY_CAST(substr(trim(filing_date, ' ' || chr(9)), 1, 10) AS DATE) AS TIMESTAMP) END AS filing_date,
        CASE WHEN regexp_full_match(trim(issuance_date, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?')
             THEN CAST(TRY_CAST(substr(trim(issuance_date, ' ' || chr(9)), 1, 10) AS DATE) AS TIMESTAMP) END AS issuance_date,
        permit_type, permit_subtype, job_type,
        borough IS NULL AS borough_missing
    FROM permit_filings
    WHERE permit_type IN ('NB', 'A1')
)
SELECT
    record_id, borough, bin, block, lot, community_board, filing_date, issuance_date,
    permit_type, permit_subtype, job_type,
    CAST(year(filing_date) AS INTEGER) AS permit_year,
    CAST(month(filing_date) AS INTEGER) AS permit_month,
    CASE WHEN issuance_date IS NULL OR filing_date IS NULL THEN NULL
         ELSE greatest(CAST(date_diff('day', filing_date, issuance_date) AS BIGINT), 0) END AS approval_lag_days,
    CASE WHEN permit_type = 'NB' THEN 1 ELSE 0 END AS is_new_building
FROM typed
WHERE filing_date >= TIMESTAMP '2015-01-01' AND NOT borough_missing
QUALIFY row_number() OVER (PARTITION BY bin, filing_date, permit_type ORDER BY record_id) = 1

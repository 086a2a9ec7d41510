-- depends: permit_filings
-- NB and A1 filings filed on or after 2015-01-01, one row per record, newest first, capped at 300,000.
SELECT record_id, borough, bin__, block, lot, community_board, filing_date, issuance_date,
       permit_type, permit_subtype, job_type
FROM (SELECT DISTINCT ON (record_id) * FROM permit_filings
      WHERE permit_type IN ('NB', 'A1') AND CASE WHEN regexp_full_match(trim(filing_date, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(trim(filing_date, ' ' || chr(9)), 1, 10) AS DATE) END >= DATE '2015-01-01')
ORDER BY CASE WHEN regexp_full_match(trim(filing_date, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(trim(filing_date, ' ' || chr(9)), 1, 10) AS DATE) END DESC, record_id
LIMIT 300000

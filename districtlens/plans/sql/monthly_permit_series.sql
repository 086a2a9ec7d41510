-- depends: clean_permits
-- Permits per calendar month of filing, from the first to the last month, empty months as 0.
WITH dated AS (SELECT * FROM clean_permits WHERE filing_date IS NOT NULL),
counts AS (SELECT last_day(CAST(filing_date AS DATE)) AS month_end, CAST(count(permit_type) AS BIGINT) AS permits FROM dated GROUP BY 1),
spine AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT min(filing_date) AS lo, max(filing_date) AS hi FROM dated) b,
         generate_series(date_trunc('month', b.lo), date_trunc('month', b.hi), INTERVAL 1 MONTH) g(m)
    WHERE b.lo IS NOT NULL
)
SELECT spine.month_end, coalesce(counts.permits, 0) AS permits FROM spine LEFT JOIN counts USING (month_end)

-- depends: feature_table
-- Percent of district-years labelled high per borough.
SELECT borough, 100 * avg(high_development) AS pct_high, CAST(count(*) AS BIGINT) AS n_rows
FROM feature_table WHERE borough IS NOT NULL GROUP BY 1

-- depends: feature_table
-- District-years per label value, with shares.
SELECT high_development, CAST(count(*) AS BIGINT) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM feature_table GROUP BY 1

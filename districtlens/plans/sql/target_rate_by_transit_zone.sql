-- depends: feature_table
-- Label rate where most lots are near a station, against the rest.
SELECT CASE WHEN pct_within_800m_subway > 0.5 THEN 1 ELSE 0 END AS tod_zone,
       avg(high_development) AS high_rate, CAST(count(*) AS BIGINT) AS n_rows
FROM feature_table GROUP BY 1

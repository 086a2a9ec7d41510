-- depends: clean_sales
-- Exact median of individual sale prices per borough and year.
SELECT borough, sale_year, quantile_cont(sale_price, 0.5) AS median_sale_price, CAST(count(*) AS BIGINT) AS n_sales
FROM clean_sales WHERE borough IS NOT NULL AND sale_year IS NOT NULL GROUP BY ALL

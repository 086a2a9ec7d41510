-- depends: sales_panel
-- Per borough and year: median of neighborhood medians, mean appreciation, total sales.
SELECT borough, sale_year,
       quantile_cont(median_sale_price, 0.5) AS borough_median_price,
       avg(price_appreciation_yoy) AS borough_price_appreciation,
       CAST(sum(num_sales) AS BIGINT) AS borough_num_sales
FROM sales_panel
WHERE borough IS NOT NULL AND sale_year IS NOT NULL
GROUP BY ALL

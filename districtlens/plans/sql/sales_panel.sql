-- depends: clean_sales
-- Per borough, neighborhood and year: exact medians, sale count, change over the previous row.
WITH g AS (
    SELECT borough, neighborhood, sale_year,
           quantile_cont(sale_price, 0.5) AS median_sale_price,
           quantile_cont(price_per_sqft, 0.5) AS median_price_per_sqft,
           CAST(count(sale_price) AS BIGINT) AS num_sales
    FROM clean_sales
    WHERE borough IS NOT NULL AND neighborhood IS NOT NULL AND sale_year IS NOT NULL
    GROUP BY ALL
)
SELECT borough, neighborhood, sale_year,
       CAST(median_sale_price AS DOUBLE) AS median_sale_price,
       CAST(median_price_per_sqft AS DOUBLE) AS median_price_per_sqft,
       num_sales,
       CASE WHEN lag(median_sale_price) OVER w <> 0 THEN median_sale_price / lag(median_sale_price) OVER w - 1 END AS price_appreciation_yoy
FROM g
WINDOW w AS (PARTITION BY borough, neighborhood ORDER BY sale_year)

-- depends: borough_sales_year
-- Each borough's value of each measure from the latest year where that measure is non-null.
SELECT borough,
       arg_max(borough_median_price, sale_year) FILTER (WHERE borough_median_price IS NOT NULL) AS borough_median_price,
       arg_max(borough_price_appreciation, sale_year) FILTER (WHERE borough_price_appreciation IS NOT NULL) AS borough_price_appreciation,
       arg_max(borough_num_sales, sale_year) FILTER (WHERE borough_num_sales IS NOT NULL) AS borough_num_sales
FROM borough_sales_year
GROUP BY borough

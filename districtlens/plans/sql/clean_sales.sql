-- depends: property_sales
-- Clean property sales: keep prices above 1, then at most their exact p99, then
-- rows with neighborhood and date; decode the borough digit; derive year,
-- quarter and price per square foot.
WITH typed AS (
    SELECT borough, neighborhood, building_class_category, tax_class_at_present, block, lot, zip_code,
        residential_units, commercial_units, total_units,
        CASE WHEN regexp_full_match(trim(land_square_feet, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(land_square_feet, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(land_square_feet, ' ' || chr(9)) AS DOUBLE) END AS land_square_feet,
        CASE WHEN regexp_full_match(trim(gross_square_feet, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(gross_square_feet, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(gross_square_feet, ' ' || chr(9)) AS DOUBLE) END AS gross_square_feet,
        CASE WHEN regexp_full_match(trim(year_built, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(year_built, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(year_built, ' ' || chr(9)) AS DOUBLE) END AS year_built,
        CASE WHEN regexp_full_match(trim(sale_price, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(sale_price, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(sale_price, ' ' || chr(9)) AS DOUBLE) END AS sale_price,
        CASE WHEN regexp_full_match(trim(sale_date, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?')
             THEN CAST(TRY_CAST(substr(trim(sale_date, ' ' || chr(9)), 1, 10) AS DATE) AS TIMESTAMP) END AS sale_date,
        CASE WHEN regexp_full_match(trim(borough, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(borough, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(borough, ' ' || chr(9)) AS DOUBLE) END AS borough_num
    FROM property_sales
), market AS (
    SELECT * FROM typed WHERE sale_price > 1
), cap AS (
    SELECT quantile_cont(sale_price, 0.99) AS price_cap FROM market
), kept AS (
    SELECT market.* FROM market CROSS JOIN cap
    WHERE sale_price <= price_cap AND neighborhood IS NOT NULL AND sale_date IS NOT NULL
)
SELECT
    CASE WHEN borough_num = floor(borough_num) THEN
        CASE CAST(borough_num AS BIGINT) WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn'
            WHEN 4 THEN 'Queens' WHEN 5 THEN 'Staten Island' ELSE borough END
        ELSE borough END AS borough,
    neighborhood, building_class_category, tax_class_at_present, block, lot, zip_code,
    residential_units, commercial_units, total_units, land_square_feet, gross_square_feet, year_built,
    sale_price, sale_date,
    CAST(year(sale_date) AS INTEGER) AS sale_year,
    CAST(quarter(sale_date) AS INTEGER) AS sale_quarter,
    CASE WHEN gross_square_feet > 0 THEN sale_price / gross_square_feet END AS price_per_sqft
FROM kept

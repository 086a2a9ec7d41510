-- depends: property_sales
-- The fifteen sale columns, newest sale first (ties on every column), capped at 200,000.
SELECT borough, neighborhood, building_class_category, tax_class_at_present, block, lot, zip_code,
       residential_units, commercial_units, total_units, land_square_feet, gross_square_feet, year_built,
       sale_price, sale_date
FROM property_sales
ORDER BY CASE WHEN regexp_full_match(trim(sale_date, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(trim(sale_date, ' ' || chr(9)), 1, 10) AS DATE) END DESC NULLS LAST, borough NULLS FIRST, neighborhood NULLS FIRST,
         building_class_category NULLS FIRST, tax_class_at_present NULLS FIRST, block NULLS FIRST, lot NULLS FIRST,
         zip_code NULLS FIRST, residential_units NULLS FIRST, commercial_units NULLS FIRST, total_units NULLS FIRST,
         land_square_feet NULLS FIRST, gross_square_feet NULLS FIRST, year_built NULLS FIRST, sale_price NULLS FIRST,
         sale_date NULLS FIRST
LIMIT 200000

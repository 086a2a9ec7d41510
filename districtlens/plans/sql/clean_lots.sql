-- depends: tax_lots
-- Clean tax lots: plain-decimal coercion, plausibility and bounding-box filters,
-- alias-normalised borough, land-use label and vacancy, age and ratios from
-- uncapped values, then four measures capped at their exact p99.
WITH typed AS (
    SELECT bbl, borough, block, lot, cd, zonedist1, landuse,
        CASE WHEN regexp_full_match(trim(lotarea, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(lotarea, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(lotarea, ' ' || chr(9)) AS DOUBLE) END AS lotarea,
        CASE WHEN regexp_full_match(trim(bldgarea, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(bldgarea, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(bldgarea, ' ' || chr(9)) AS DOUBLE) END AS bldgarea,
        CASE WHEN regexp_full_match(trim(numfloors, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(numfloors, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(numfloors, ' ' || chr(9)) AS DOUBLE) END AS numfloors,
        CASE WHEN regexp_full_match(trim(yearbuilt, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(yearbuilt, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(yearbuilt, ' ' || chr(9)) AS DOUBLE) END AS yearbuilt,
        CASE WHEN regexp_full_match(trim(assesstot, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(assesstot, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(assesstot, ' ' || chr(9)) AS DOUBLE) END AS assesstot,
        CASE WHEN regexp_full_match(trim(latitude, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(latitude, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(latitude, ' ' || chr(9)) AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(trim(longitude, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(longitude, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(longitude, ' ' || chr(9)) AS DOUBLE) END AS longitude,
        CASE WHEN regexp_full_match(trim(landuse, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(landuse, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(landuse, ' ' || chr(9)) AS DOUBLE) END AS landuse_num
    FROM tax_lots
), kept AS (
    SELECT * FROM typed
    WHERE yearbuilt > 1800 AND lotarea > 0
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND bbl IS NOT NULL
      AND latitude BETWEEN 40.4 AND 41.0 AND longitude BETWEEN -74.3 AND -73.6
), derived AS (
    SELECT bbl,
        CASE upper(trim(borough, ' ' || chr(9)))
            WHEN 'MANHATTAN' THEN 'Manhattan' WHEN 'MN' THEN 'Manhattan'
            WHEN 'BRONX' THEN 'Bronx' WHEN 'BX' THEN 'Bronx'
            WHEN 'BROOKLYN' THEN 'Brooklyn' WHEN 'BK' THEN 'Brooklyn'
            WHEN 'QUEENS' THEN 'Queens' WHEN 'QN' THEN 'Queens'
            WHEN 'STATEN ISLAND' THEN 'Staten Island' WHEN 'SI' THEN 'Staten Island'
            ELSE borough END AS borough,
        block, lot,
        CASE WHEN regexp_full_match(trim(cd, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(cd, ' ' || chr(9)) AS INTEGER) END AS cd,
        zonedist1, landuse, lotarea, bldgarea, numfloors, yearbuilt, assesstot, latitude, longitude,
        CASE WHEN landuse_num = floor(landuse_num) THEN
            CASE CAST(landuse_num AS BIGINT)
                WHEN 1 THEN 'One/Two Family' WHEN 2 THEN 'Multi-Family Walkup'
                WHEN 3 THEN 'Multi-Family Elevator' WHEN 4 THEN 'Mixed Residential/Commercial'
                WHEN 5 THEN 'Commercial/Office' WHEN 6 THEN 'Industrial'
                WHEN 7 THEN 'Transportation' WHEN 8 THEN 'Public Facilities'
                WHEN 9 THEN 'Open Space' WHEN 10 THEN 'Parking' WHEN 11 THEN 'Vacant Land'
                ELSE 'Other' END
            ELSE 'Other' END AS landuse_desc,
        CASE WHEN landuse_num = 11 THEN 1 ELSE 0 END AS is_vacant,
        CASE WHEN 2025 - yearbuilt < 0 THEN 0 ELSE 2025 - yearbuilt END AS building_age,
        CASE WHEN lotarea > 0 THEN assesstot / lotarea END AS value_per_sqft,
        CASE WHEN lotarea > 0 THEN bldgarea / lotarea END AS far_proxy
    FROM kept
), caps AS (
    SELECT quantile_cont(assesstot, 0.99) AS cap_assesstot,
           quantile_cont(value_per_sqft, 0.99) AS cap_value_per_sqft,
           quantile_cont(bldgarea, 0.99) AS cap_bldgarea,
           quantile_cont(far_proxy, 0.99) AS cap_far_proxy
    FROM derived
)
SELECT bbl, borough, block, lot, cd, zonedist1, landuse, lotarea,
    CASE WHEN bldgarea > cap_bldgarea THEN cap_bldgarea ELSE bldgarea END AS bldgarea,
    numfloors, yearbuilt,
    CASE WHEN assesstot > cap_assesstot THEN cap_assesstot ELSE assesstot END AS assesstot,
    latitude, longitude, landuse_desc, is_vacant, building_age,
    CASE WHEN value_per_sqft > cap_value_per_sqft THEN cap_value_per_sqft ELSE value_per_sqft END AS value_per_sqft,
    CASE WHEN far_proxy > cap_far_proxy THEN cap_far_proxy ELSE far_proxy END AS far_proxy
FROM derived CROSS JOIN caps

-- depends: tax_lots
-- The fourteen snapshot columns for the 100,000 smallest bbl values.
SELECT bbl, borough, block, lot, cd, zonedist1, landuse, lotarea, bldgarea, numfloors, yearbuilt, assesstot,
       latitude, longitude
FROM tax_lots ORDER BY bbl LIMIT 100000

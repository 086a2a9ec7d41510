-- depends: clean_lots, clean_stations
-- Lots and stations projected to the state plane (Lambert conformal conic, US feet).
SELECT 'lot' AS kind, CAST(bbl AS VARCHAR) AS id, (984250.0 + 40312362.33810724 * pow(tan(0.7853981633974483 - radians(latitude) / 2) / pow((1.0 - 0.08181919104281579 * sin(radians(latitude))) / (1.0 + 0.08181919104281579 * sin(radians(latitude))), 0.08181919104281579 / 2), 0.6540820912038099) * sin(0.6540820912038099 * (radians(longitude) - -1.2915436464758039))) AS x_ft, (0.0 + 24483337.847999055 - 40312362.33810724 * pow(tan(0.7853981633974483 - radians(latitude) / 2) / pow((1.0 - 0.08181919104281579 * sin(radians(latitude))) / (1.0 + 0.08181919104281579 * sin(radians(latitude))), 0.08181919104281579 / 2), 0.6540820912038099) * cos(0.6540820912038099 * (radians(longitude) - -1.2915436464758039))) AS y_ft FROM clean_lots
UNION ALL
SELECT 'station' AS kind, stop_id AS id, (984250.0 + 40312362.33810724 * pow(tan(0.7853981633974483 - radians(latitude) / 2) / pow((1.0 - 0.08181919104281579 * sin(radians(latitude))) / (1.0 + 0.08181919104281579 * sin(radians(latitude))), 0.08181919104281579 / 2), 0.6540820912038099) * sin(0.6540820912038099 * (radians(longitude) - -1.2915436464758039))) AS x_ft, (0.0 + 24483337.847999055 - 40312362.33810724 * pow(tan(0.7853981633974483 - radians(latitude) / 2) / pow((1.0 - 0.08181919104281579 * sin(radians(latitude))) / (1.0 + 0.08181919104281579 * sin(radians(latitude))), 0.08181919104281579 / 2), 0.6540820912038099) * cos(0.6540820912038099 * (radians(longitude) - -1.2915436464758039))) AS y_ft FROM clean_stations

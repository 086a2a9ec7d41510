-- depends: permit_panel, district_profile, borough_sales_year, latest_borough_sales
-- District-year features: panel, district profile, borough sales with fallback to the
-- latest known value, top-quartile label, infinities cleared, medians imputed.
WITH merged AS (
    SELECT p.borough,
           CASE WHEN length(CAST(p.community_board AS VARCHAR)) < 3 THEN lpad(CAST(p.community_board AS VARCHAR), 3, '0')
                ELSE CAST(p.community_board AS VARCHAR) END AS community_board,
           p.permit_year, p.total_permits, p.new_buildings, p.major_alterations,
           p.avg_approval_lag, p.permit_growth_yoy, p.permits_3yr_avg,
           d.avg_lot_area, d.avg_bldg_area, d.avg_floors, d.avg_building_age, d.pct_vacant,
           d.avg_assessed_value, d.avg_value_per_sqft, d.avg_far_proxy, d.avg_dist_to_subway_m,
           d.pct_within_800m_subway, CAST(d.num_lots AS DOUBLE) AS num_lots,
           coalesce(s.borough_median_price, l.borough_median_price) AS borough_median_price,
           coalesce(s.borough_price_appreciation, l.borough_price_appreciation) AS borough_price_appreciation,
           coalesce(s.borough_num_sales, l.borough_num_sales) AS borough_num_sales
    FROM permit_panel p
    LEFT JOIN district_profile d ON p.borough = d.borough AND p.community_board = d.community_board
    LEFT JOIN borough_sales_year s ON p.borough = s.borough AND p.permit_year = s.sale_year
    LEFT JOIN latest_borough_sales l ON p.borough = l.borough
), labelled AS (
    SELECT m.*, CASE WHEN m.total_permits >= t.threshold THEN 1 ELSE 0 END AS high_development
    FROM merged m
    LEFT JOIN (SELECT permit_year, quantile_cont(total_permits, 0.75) AS threshold FROM merged GROUP BY permit_year) t
      USING (permit_year)
), med AS (
    SELECT quantile_cont(avg_approval_lag, 0.5) AS m_lag, quantile_cont(permit_growth_yoy, 0.5) AS m_growth,
           quantile_cont(permits_3yr_avg, 0.5) AS m_3yr, quantile_cont(avg_lot_area, 0.5) AS m_lot,
           quantile_cont(avg_bldg_area, 0.5) AS m_bldg, quantile_cont(avg_floors, 0.5) AS m_floors,
           quantile_cont(avg_building_age, 0.5) AS m_age, quantile_cont(pct_vacant, 0.5) AS m_vac,
           quantile_cont(avg_assessed_value, 0.5) AS m_assess, quantile_cont(avg_value_per_sqft, 0.5) AS m_vps,
           quantile_cont(avg_far_proxy, 0.5) AS m_far, quantile_cont(avg_dist_to_subway_m, 0.5) AS m_dist,
           quantile_cont(pct_within_800m_subway, 0.5) AS m_within, quantile_cont(num_lots, 0.5) AS m_lots
    FROM labelled
)
SELECT borough, community_board, permit_year, total_permits, new_buildings, major_alterations,
       coalesce(avg_approval_lag, m_lag) AS avg_approval_lag,
       coalesce(permit_growth_yoy, m_growth) AS permit_growth_yoy,
       coalesce(permits_3yr_avg, m_3yr) AS permits_3yr_avg,
       coalesce(avg_lot_area, m_lot) AS avg_lot_area,
       coalesce(avg_bldg_area, m_bldg) AS avg_bldg_area,
       coalesce(avg_floors, m_floors) AS avg_floors,
       coalesce(avg_building_age, m_age) AS avg_building_age,
       coalesce(pct_vacant, m_vac) AS pct_vacant,
       coalesce(avg_assessed_value, m_assess) AS avg_assessed_value,
       coalesce(avg_value_per_sqft, m_vps) AS avg_value_per_sqft,
       coalesce(avg_far_proxy, m_far) AS avg_far_proxy,
       coalesce(avg_dist_to_subway_m, m_dist) AS avg_dist_to_subway_m,
       coalesce(pct_within_800m_subway, m_within) AS pct_within_800m_subway,
       coalesce(num_lots, m_lots) AS num_lots,
       borough_median_price, borough_price_appreciation, borough_num_sales, high_development
FROM labelled CROSS JOIN med

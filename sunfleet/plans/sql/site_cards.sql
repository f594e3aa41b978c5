-- Each site with its location and investing company.
WITH cards AS (
  SELECT s.id AS site_id, s.investment_company_id, s.name, s.report_total_device, s.location_id,
         s.bulk_sale_default_rate, l.zip_code, l.city_name, l.area_name, l.longitude, l.latitude,
         l.distinguish, c.name AS company
  FROM sites s JOIN location l ON l.id = s.location_id JOIN company c ON c.id = s.investment_company_id
)
SELECT * FROM cards

-- Per site-role user, the cards their role lets them see.
WITH cards AS (
  SELECT s.id AS site_id, s.investment_company_id, s.name, s.report_total_device, s.location_id,
         s.bulk_sale_default_rate, l.zip_code, l.city_name, l.area_name, l.longitude, l.latitude,
         l.distinguish, c.name AS company
  FROM sites s JOIN location l ON l.id = s.location_id JOIN company c ON c.id = s.investment_company_id
), granted AS (
  SELECT user_id, site_id FROM user_site_access
  UNION
  SELECT m.user_id, s.id FROM company_users m JOIN sites s ON s.investment_company_id = m.company_id
), visible AS (
  SELECT u.id AS user_id, s.id AS site_id
  FROM users u JOIN company_users m ON m.user_id = u.id JOIN sites s ON s.om_company_id = m.company_id
  WHERE u.group_id IN (4, 5)
  UNION
  SELECT g.user_id, g.site_id FROM granted g JOIN users u ON u.id = g.user_id
  WHERE u.group_id IS NULL OR u.group_id NOT IN (4, 5)
)
SELECT v.user_id, c.site_id, c.investment_company_id, c.name, c.report_total_device, c.location_id, c.bulk_sale_default_rate, c.zip_code, c.city_name, c.area_name, c.longitude, c.latitude, c.distinguish, c.company FROM visible v JOIN cards c ON c.site_id = v.site_id

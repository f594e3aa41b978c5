-- Companies of each user without a direct card.
WITH cards AS (
  SELECT s.id AS site_id, s.investment_company_id, s.name, s.report_total_device, s.location_id,
         s.bulk_sale_default_rate, l.zip_code, l.city_name, l.area_name, l.longitude, l.latitude,
         l.distinguish, c.name AS company
  FROM sites s JOIN location l ON l.id = s.location_id JOIN company c ON c.id = s.investment_company_id
), direct_users AS (
  SELECT DISTINCT a.user_id FROM user_site_access a JOIN cards c ON c.site_id = a.site_id
)
SELECT DISTINCT u.id AS user_id, m.company_id, co.name AS company_name
FROM users u JOIN company_users m ON m.user_id = u.id JOIN company co ON co.id = m.company_id
WHERE u.id NOT IN (SELECT user_id FROM direct_users)

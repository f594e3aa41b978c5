-- Per user, scoped sites matching word 光電 or region 南.
WITH cards AS (
  SELECT s.id AS site_id, s.investment_company_id, s.name, s.report_total_device, s.location_id,
         s.bulk_sale_default_rate, l.zip_code, l.city_name, l.area_name, l.longitude, l.latitude,
         l.distinguish, c.name AS company
  FROM sites s JOIN location l ON l.id = s.location_id JOIN company c ON c.id = s.investment_company_id
), granted AS (
  SELECT user_id, site_id FROM user_site_access
  UNION
  SELECT m.user_id, s.id FROM company_users m JOIN sites s ON s.investment_company_id = m.company_id
), maintained AS (
  SELECT u.id AS user_id, s.id AS site_id
  FROM users u JOIN company_users m ON m.user_id = u.id JOIN sites s ON s.om_company_id = m.company_id
  WHERE u.group_id IN (4, 5)
), scope AS (
  SELECT u.id AS user_id, c.site_id FROM users u, cards c WHERE u.group_id = 1
  UNION
  SELECT user_id, site_id FROM maintained WHERE site_id IN (SELECT site_id FROM cards)
  UNION
  SELECT g.user_id, g.site_id FROM granted g JOIN users u ON u.id = g.user_id
  WHERE (u.group_id IS NULL OR u.group_id NOT IN (1, 4, 5)) AND g.site_id IN (SELECT site_id FROM cards)
), hits AS (
  SELECT s.user_id, count(*) AS n FROM scope s JOIN cards c ON c.site_id = s.site_id WHERE (c.name LIKE '%光電%' OR c.company LIKE '%光電%' OR c.distinguish LIKE '%南%')
  GROUP BY s.user_id
)
SELECT u.id AS user_id, coalesce(h.n, 0) AS site_count FROM users u LEFT JOIN hits h ON h.user_id = u.id

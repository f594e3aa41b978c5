-- Per user, matching direct cards for word 光電, else matching company cards.
WITH cards AS (
  SELECT s.id AS site_id, s.investment_company_id, s.name, s.report_total_device, s.location_id,
         s.bulk_sale_default_rate, l.zip_code, l.city_name, l.area_name, l.longitude, l.latitude,
         l.distinguish, c.name AS company
  FROM sites s JOIN location l ON l.id = s.location_id JOIN company c ON c.id = s.investment_company_id
), matching AS (SELECT * FROM cards c WHERE (c.name LIKE '%光電%' OR c.company LIKE '%光電%')), direct AS (
  SELECT DISTINCT a.user_id, a.site_id FROM user_site_access a
  WHERE a.user_id IN (SELECT id FROM users) AND a.site_id IN (SELECT site_id FROM matching)
), via_company AS (
  SELECT DISTINCT m.user_id, s.id AS site_id FROM company_users m
  JOIN sites s ON s.investment_company_id = m.company_id
  WHERE m.user_id IN (SELECT id FROM users) AND s.id IN (SELECT site_id FROM matching)
    AND m.user_id NOT IN (SELECT user_id FROM direct)
), chosen AS (
  SELECT user_id, site_id, 'direct' AS source FROM direct
  UNION ALL
  SELECT user_id, site_id, 'company' FROM via_company
), result AS (
  SELECT ch.user_id, c.site_id, c.investment_company_id, c.name, c.report_total_device, c.location_id, c.bulk_sale_default_rate, c.zip_code, c.city_name, c.area_name, c.longitude, c.latitude, c.distinguish, c.company, ch.source FROM chosen ch JOIN matching c ON c.site_id = ch.site_id
)
SELECT * FROM result

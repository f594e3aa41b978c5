WITH held(link, id, target) AS (
  SELECT 'notification.warn_id', warn_id, 'warn' FROM notification
  UNION ALL SELECT 'link_site.user_id', user_id, 'app_user' FROM link_site
  UNION ALL SELECT 'user_site_access.user_id', user_id, 'users' FROM user_site_access
  UNION ALL SELECT 'company_users.user_id', user_id, 'users' FROM company_users
  UNION ALL SELECT 'user_site_access.site_id', site_id, 'sites' FROM user_site_access
  UNION ALL SELECT 'company_users.company_id', company_id, 'company' FROM company_users
  UNION ALL SELECT 'sites.investment_company_id', investment_company_id, 'company' FROM sites
  UNION ALL SELECT 'sites.om_company_id', om_company_id, 'company' FROM sites
  UNION ALL SELECT 'sites.location_id', location_id, 'location' FROM sites
  UNION ALL SELECT 'node.site_id', site_id, 'sites' FROM equipment WHERE kind = 'node'
  UNION ALL SELECT kind || '.parent_id', parent_id, CASE kind WHEN 'device' THEN 'node' WHEN 'mppt' THEN 'device' ELSE 'mppt' END
            FROM equipment WHERE kind IN ('device', 'mppt', 'ssc')),
known(id, target) AS (
  SELECT id, 'warn' FROM warn UNION ALL SELECT id, 'app_user' FROM app_user UNION ALL SELECT id, 'users' FROM users
  UNION ALL SELECT id, 'sites' FROM sites UNION ALL SELECT id, 'company' FROM company
  UNION ALL SELECT id, 'location' FROM location UNION ALL SELECT id, kind FROM equipment)
SELECT link, id AS missing_id, count(*) AS row_count FROM held h
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.target = h.target AND k.id = h.id) GROUP BY ALL

WITH nodes AS (SELECT id, site_id FROM equipment WHERE kind = 'node'),
     node_counts AS (SELECT site_id, count(*) AS nodes FROM nodes GROUP BY ALL),
     device_sums AS (SELECT n.site_id, count(*) AS devices, sum(coalesce(d.installed_capacity, 0)) AS capacity
                     FROM equipment d JOIN nodes n ON d.kind = 'device' AND d.parent_id = n.id GROUP BY ALL),
     held AS (SELECT s.investment_company_id AS company_id, s.id AS site_id, s.name, coalesce(nodes, 0) AS nodes,
                     coalesce(devices, 0) AS devices, coalesce(capacity, 0) AS capacity
              FROM sites s LEFT JOIN node_counts n ON n.site_id = s.id LEFT JOIN device_sums d ON d.site_id = s.id)
SELECT 'site' AS level, company_id, site_id, name, 1 AS site_count, nodes AS node_count, devices AS device_count,
       CAST(capacity AS DECIMAL(22, 2)) AS installed_capacity FROM held
UNION ALL
SELECT 'company', h.company_id, NULL, any_value(c.name), count(*), sum(nodes), sum(devices), sum(capacity)
FROM held h LEFT JOIN company c ON c.id = h.company_id GROUP BY h.company_id
UNION ALL
SELECT 'fleet', NULL, NULL, NULL, count(*), coalesce(sum(nodes), 0), coalesce(sum(devices), 0), coalesce(sum(capacity), 0) FROM held

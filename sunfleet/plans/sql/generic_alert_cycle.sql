-- Generic notices that the 2025-05-28 poll renders and records.
WITH pending AS (
  SELECT * FROM warn w
  WHERE w.created_at >= TIMESTAMP '2025-05-28 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM notification n
                    WHERE n.plant_no = w.plant_no
                      AND CAST(n.created_at AS DATE) = DATE '2025-05-28')
), newest AS (
  SELECT DISTINCT ON (plant_no) * FROM pending
  ORDER BY plant_no, created_at DESC NULLS LAST, id DESC
), delivered AS (
  SELECT n.plant_no, n.id AS warn_id, u.line_token, u.id AS user_id, n.created_at, n.site_name,
         n.source_updated_at
  FROM newest n
  JOIN (SELECT DISTINCT plant_no, user_id FROM link_site) l ON l.plant_no = n.plant_no
  JOIN app_user u ON u.id = l.user_id
  WHERE u.line_token IS NOT NULL AND length(u.line_token) > 0
)
SELECT plant_no, warn_id, user_id, line_token,
       '異常通報' || chr(10) || '案場名稱：' || coalesce(site_name, 'null') || chr(10) || '最後更新時間：'
       || coalesce(strftime(source_updated_at, '%Y-%m-%d %H:%M:%S'), 'Invalid date') AS message
FROM delivered

-- Every unalerted warning since 2025-05-28 00:00 paired with every subscription row.
SELECT w.id AS warn_id, w.plant_no, w.site_name, w.msg, w.created_at, w.source_updated_at,
       u.id AS user_id, u.user_name, u.line_token
FROM warn w
LEFT JOIN link_site l ON l.plant_no = w.plant_no
LEFT JOIN app_user u ON u.id = l.user_id
WHERE w.created_at >= TIMESTAMP '2025-05-28 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM notification n
                  WHERE n.plant_no = w.plant_no
                    AND CAST(n.created_at AS DATE) = DATE '2025-05-28')

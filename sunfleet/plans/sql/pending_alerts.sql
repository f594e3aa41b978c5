-- Newest unalerted warning per plant for 2025-05-28, once per recipient.
WITH pending AS (
  SELECT * FROM warn w
  WHERE w.created_at >= TIMESTAMP '2025-05-28 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM notification n
                    WHERE n.plant_no = w.plant_no
                      AND CAST(n.created_at AS DATE) = DATE '2025-05-28')
), newest AS (
  SELECT DISTINCT ON (plant_no) * FROM pending
  ORDER BY plant_no, created_at DESC NULLS LAST, id DESC
), matched AS (
  SELECT DISTINCT l.plant_no, u.id AS user_id, u.user_name, u.line_token, u.id AS linked_user_id
  FROM link_site l JOIN app_user u ON u.id = l.user_id
), dangling AS (
  SELECT l.plant_no, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS user_name,
         CAST(NULL AS VARCHAR) AS line_token, min(l.user_id) AS linked_user_id
  FROM link_site l
  WHERE NOT EXISTS (SELECT 1 FROM app_user u WHERE u.id = l.user_id)
  GROUP BY l.plant_no
), recipients AS (SELECT * FROM matched UNION ALL SELECT * FROM dangling)
SELECT n.id AS warn_id, n.plant_no, n.site_name, n.msg, n.created_at, n.source_updated_at,
       r.user_id, r.user_name, r.line_token, r.linked_user_id
FROM newest n LEFT JOIN recipients r ON r.plant_no = n.plant_no

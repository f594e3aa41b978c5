-- The 2025-05-28 plant summary, once per recipient; the ledger is ignored.
WITH today AS (
  SELECT * FROM warn
  WHERE created_at >= TIMESTAMP '2025-05-28 00:00:00' AND created_at < TIMESTAMP '2025-05-29 00:00:00'
    AND plant_no IS NOT NULL
), summary AS (
  SELECT DISTINCT ON (plant_no) plant_no, id AS warn_id, site_name, msg, created_at, source_updated_at,
         count(*) OVER (PARTITION BY plant_no) AS warn_count
  FROM today ORDER BY plant_no, created_at DESC, id DESC
), recipients AS (
  SELECT DISTINCT l.plant_no, u.id AS user_id, u.user_name, u.line_token
  FROM link_site l JOIN app_user u ON u.id = l.user_id
  UNION ALL
  SELECT DISTINCT l.plant_no, NULL, NULL, NULL
  FROM link_site l WHERE NOT EXISTS (SELECT 1 FROM app_user u WHERE u.id = l.user_id)
)
SELECT s.*, r.user_id, r.user_name, r.line_token
FROM summary s LEFT JOIN recipients r ON r.plant_no = s.plant_no

-- Outbox rows of the 2025-05-28 digest run.
SELECT DATE '2025-05-28' AS day, 'line' AS channel, line_token AS recipient, plant_no, user_id, message
FROM (
WITH today AS (
  SELECT * FROM warn
  WHERE created_at >= TIMESTAMP '2025-05-28 00:00:00' AND created_at < TIMESTAMP '2025-05-29 00:00:00'
    AND plant_no IS NOT NULL
), summary AS (
  SELECT DISTINCT ON (plant_no) plant_no, site_name, count(*) OVER (PARTITION BY plant_no) AS warn_count
  FROM today ORDER BY plant_no, created_at DESC, id DESC
)
SELECT s.plant_no, u.id AS user_id, u.line_token,
       '異常統計' || chr(10) || '【 ' || s.plant_no || ' 】案場名稱：' || coalesce(s.site_name, 'null')
       || chr(10) || '發報次數：【 ' || CAST(s.warn_count AS VARCHAR) || ' 】' AS message
FROM summary s
JOIN (SELECT DISTINCT plant_no, user_id FROM link_site) l ON l.plant_no = s.plant_no
JOIN app_user u ON u.id = l.user_id
WHERE u.line_token IS NOT NULL AND length(u.line_token) > 0
)

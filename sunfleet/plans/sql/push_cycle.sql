-- Outbox rows of the 2025-05-28 push run.
SELECT DATE '2025-05-28' AS day, 'push' AS channel, firebase_token AS recipient, plant_no, user_id, title, body AS message, payload
FROM (
WITH today AS (
  SELECT * FROM warn
  WHERE created_at >= TIMESTAMP '2025-05-28 00:00:00' AND created_at < TIMESTAMP '2025-05-29 00:00:00'
    AND plant_no IS NOT NULL
), summary AS (
  SELECT DISTINCT ON (plant_no) plant_no, id AS warn_id, site_name, msg, created_at, source_updated_at,
         count(*) OVER (PARTITION BY plant_no) AS warn_count
  FROM today ORDER BY plant_no, created_at DESC, id DESC
), recipients AS (
  SELECT DISTINCT l.plant_no, u.id AS user_id, u.user_name
  FROM link_site l JOIN app_user u ON u.id = l.user_id
  UNION ALL
  SELECT DISTINCT l.plant_no, NULL, NULL
  FROM link_site l WHERE NOT EXISTS (SELECT 1 FROM app_user u WHERE u.id = l.user_id)
), arrays AS (
  SELECT id, app_token FROM app_user
  WHERE app_token IS NOT NULL AND json_valid(app_token) AND json_type(app_token) = 'ARRAY'
), tokens AS (
  SELECT user_id, pos,
         CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.firebase_token') = 'VARCHAR'
              THEN json_extract_string(e, '$.firebase_token') END AS firebase_token
  FROM (SELECT a.id AS user_id, CAST(i AS INTEGER) AS pos,
               json_extract(a.app_token, '$[' || CAST(i AS VARCHAR) || ']') AS e
        FROM arrays a, range(CAST(json_array_length(a.app_token) AS BIGINT)) t(i))
), candidates AS (
  SELECT s.*, r.user_id, r.user_name, t.pos, t.firebase_token
  FROM summary s
  LEFT JOIN recipients r ON r.plant_no = s.plant_no
  LEFT JOIN tokens t ON t.user_id = r.user_id
), targets AS (
  SELECT DISTINCT ON (plant_no) * FROM candidates
  ORDER BY plant_no,
           CASE WHEN firebase_token IS NOT NULL AND length(firebase_token) > 0 THEN 0 ELSE 1 END,
           user_id ASC NULLS LAST, firebase_token ASC NULLS LAST
), rendered AS (
  SELECT plant_no, user_id, firebase_token, '異常通知' AS title,
         '案場名稱: ' || coalesce(site_name, 'null') || ', 訊息: 【 ' || coalesce(msg, 'null')
         || ' 】, 發報次數:【 ' || CAST(warn_count AS VARCHAR) || ' 】, 更新時間: '
         || coalesce(strftime(source_updated_at, '%Y-%m-%d %H:%M:%S'), 'Invalid date') AS body
  FROM targets WHERE firebase_token IS NOT NULL AND length(firebase_token) > 0
)
SELECT plant_no, user_id, firebase_token, title, body,
       to_json({'token': firebase_token, 'notification': {'title': title, 'body': body},
                'apns': {'payload': {'aps': {'sound': 'default'}}}})::VARCHAR AS payload
FROM rendered
)

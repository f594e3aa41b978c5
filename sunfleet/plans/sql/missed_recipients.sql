WITH alerts AS (SELECT plant_no, CAST(created_at AS DATE) AS day, sent_at,
                       TRY_CAST(CASE WHEN regexp_full_match(user_id, ' *[+-]?[0-9]+ *') THEN trim(user_id, ' ') END AS BIGINT) AS told
                FROM notification WHERE plant_no IS NOT NULL),
     days AS (SELECT plant_no, day, min(sent_at) AS first_sent_at FROM alerts GROUP BY ALL)
SELECT DISTINCT d.plant_no, d.day, u.id AS user_id, u.user_name, u.line_token, d.first_sent_at
FROM days d JOIN link_site l USING (plant_no) JOIN app_user u ON u.id = l.user_id
WHERE u.line_token <> '' AND NOT EXISTS
  (SELECT 1 FROM alerts a WHERE a.plant_no = d.plant_no AND a.day = d.day AND a.told = u.id)

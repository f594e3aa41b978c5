-- One row per entry of each user's JSON array of device tokens.
WITH arrays AS (
  SELECT id, app_token FROM app_user
  WHERE app_token IS NOT NULL AND json_valid(app_token) AND json_type(app_token) = 'ARRAY'
), entries AS (
  SELECT a.id AS user_id, CAST(i AS INTEGER) AS pos,
         json_extract(a.app_token, '$[' || CAST(i AS VARCHAR) || ']') AS e
  FROM arrays a, range(CAST(json_array_length(a.app_token) AS BIGINT)) t(i)
)
SELECT user_id, pos,
       CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.firebase_token') = 'VARCHAR'
            THEN json_extract_string(e, '$.firebase_token') END AS firebase_token
FROM entries

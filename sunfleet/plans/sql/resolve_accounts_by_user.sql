-- Every web account with its logins; a shared email's logins go to its lowest-id account.
WITH owner AS (
    SELECT email, min(id) AS account_id FROM web_user WHERE email IS NOT NULL GROUP BY email
), owned AS (
    SELECT o.account_id, l.id AS login_id, l.login_at,
           l.login_at + INTERVAL 8 HOUR AS local_login_at, l.login_at + INTERVAL 168 HOUR AS expires_at
    FROM logins l JOIN owner o ON o.email = l.email
)
SELECT w.id AS account_id, w.email, w.username, count(o.login_id) AS login_count,
       coalesce(list({'login_id': o.login_id, 'local_login_at': o.local_login_at, 'expires_at': o.expires_at}
                     ORDER BY o.login_at NULLS LAST, o.login_id) FILTER (o.login_id IS NOT NULL), []) AS logins,
       max(o.expires_at) AS latest_expiry
FROM web_user w LEFT JOIN owned o ON o.account_id = w.id
GROUP BY w.id, w.email, w.username

-- Per plant and day with warnings: alerted, or the first reason why not.
WITH days AS (
    SELECT plant_no, CAST(created_at AS DATE) AS day, count(*) AS warn_count,
           bool_or(CAST(created_at AS TIME) <= TIME '17:55:00') AS in_time
    FROM warn
    WHERE plant_no IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT d.*,
           coalesce((SELECT count(DISTINCT u.id) FROM link_site l JOIN app_user u ON u.id = l.user_id
                     WHERE l.plant_no = d.plant_no AND u.line_token <> ''), 0) AS reachable,
           coalesce((SELECT count(*) FROM notification n
                     WHERE n.plant_no = d.plant_no AND CAST(n.created_at AS DATE) = d.day), 0) AS ledger_rows
    FROM days d
)
SELECT plant_no, day, warn_count, reachable, ledger_rows,
       CASE WHEN ledger_rows > 0 THEN 'alerted' WHEN reachable = 0 THEN 'unreachable'
            WHEN NOT in_time THEN 'too_late' ELSE 'missed' END AS status
FROM counted

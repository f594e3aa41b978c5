-- Warnings at most an hour apart are one incident; a message belongs to the latest incident started by then.
WITH marked AS (
  SELECT plant_no, id, created_at,
         coalesce(created_at > lag(created_at) OVER (PARTITION BY plant_no ORDER BY created_at, id) + INTERVAL 60 MINUTE,
                  true) AS starts
  FROM warn WHERE plant_no IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY plant_no ORDER BY created_at, id) AS number FROM marked
), incidents AS (
  SELECT plant_no, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS warn_count,
         arg_min(id, (created_at, id)) AS first_warn_id
  FROM numbered GROUP BY plant_no, number
), bounded AS (
  SELECT *, lead(started_at) OVER (PARTITION BY plant_no ORDER BY started_at) AS next_start FROM incidents
)
SELECT b.plant_no, started_at, ended_at, warn_count, first_warn_id, min(n.sent_at) AS told_at
FROM bounded b LEFT JOIN notification n
  ON n.plant_no = b.plant_no AND n.sent_at >= started_at AND (next_start IS NULL OR n.sent_at < next_start)
GROUP BY ALL

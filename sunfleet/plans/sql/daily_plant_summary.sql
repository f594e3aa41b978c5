-- Per plant, the count and newest warning of 2025-05-28.
WITH today AS (
  SELECT * FROM warn
  WHERE created_at >= TIMESTAMP '2025-05-28 00:00:00' AND created_at < TIMESTAMP '2025-05-29 00:00:00'
    AND plant_no IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plant_no ORDER BY created_at DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY plant_no) AS warn_count
  FROM today
)
SELECT plant_no, id AS warn_id, site_name, msg, created_at, source_updated_at, warn_count
FROM ranked WHERE rn = 1

-- Per plant and calendar day, the count and newest warning.
WITH ranked AS (
  SELECT *, CAST(created_at AS DATE) AS day,
         row_number() OVER (PARTITION BY plant_no, CAST(created_at AS DATE)
                            ORDER BY created_at DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY plant_no, CAST(created_at AS DATE)) AS warn_count
  FROM warn WHERE plant_no IS NOT NULL AND created_at IS NOT NULL
)
SELECT plant_no, day, id AS warn_id, site_name, msg, created_at, source_updated_at, warn_count
FROM ranked WHERE rn = 1

-- Per plant and day, the first 5-minute poll slot (08:00 to 17:55) that alerts, and its warning.
WITH dated AS (
  SELECT *, CAST(created_at AS DATE) AS day,
         greatest(
           CAST(CAST(created_at AS DATE) AS TIMESTAMP) + INTERVAL 8 HOUR,
           to_timestamp(ceil(epoch_us(created_at) / 300000000.0) * 300)::TIMESTAMP
         ) AS slot
  FROM warn WHERE plant_no IS NOT NULL AND created_at IS NOT NULL
), firsts AS (
  SELECT plant_no, day, min(slot) AS first_slot FROM dated
  WHERE slot <= CAST(day AS TIMESTAMP) + INTERVAL '17 hours 55 minutes'
  GROUP BY plant_no, day
)
SELECT DISTINCT ON (d.plant_no, d.day) d.plant_no, d.day, f.first_slot, d.id AS warn_id,
       d.created_at, d.msg
FROM dated d JOIN firsts f ON f.plant_no = d.plant_no AND f.day = d.day
WHERE d.created_at <= f.first_slot
ORDER BY d.plant_no, d.day, d.created_at DESC, d.id DESC

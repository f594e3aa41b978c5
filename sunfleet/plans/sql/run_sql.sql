-- Warnings per plant since 2025-05-28 00:00.
SELECT plant_no, count(*) AS n FROM warn WHERE created_at >= TIMESTAMP '2025-05-28 00:00:00' GROUP BY plant_no

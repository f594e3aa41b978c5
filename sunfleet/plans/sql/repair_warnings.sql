-- Cleaned plant numbers; warnings that agree in all but the id are one.
WITH cleaned AS (
  SELECT * REPLACE (trim(translate(plant_no, '０１２３４５６７８９', '0123456789'),
                         ' ' || chr(9) || chr(13) || chr(10) || chr(12288)) AS plant_no)
  FROM warn
)
SELECT min(id) AS id, plant_no, site_name, msg, created_at, source_updated_at, count(*) AS copies
FROM cleaned GROUP BY plant_no, site_name, msg, created_at, source_updated_at

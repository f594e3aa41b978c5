-- Page 2 (size 10) of reports from 2024, newest period first, with totals.
WITH matching AS (SELECT * FROM files WHERE year = 2024), ranked AS (
  SELECT *, row_number() OVER (ORDER BY year DESC NULLS FIRST, month DESC NULLS FIRST, id) AS pos,
         count(*) OVER () AS total
  FROM matching
)
SELECT id, filename, file_path, strftime(uploaded_at + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS uploaded_at,
       year, month, type, pos, total, CAST(ceil(total / 10.0) AS BIGINT) AS page_total
FROM ranked WHERE pos BETWEEN 11 AND 20

-- Distinct months of 月報 reports, ascending, null last.
SELECT month, CAST(row_number() OVER (ORDER BY month ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT DISTINCT month FROM files WHERE type = '月報')

-- Distinct years of 月報 reports, ascending, null last.
SELECT year, CAST(row_number() OVER (ORDER BY year ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT DISTINCT year FROM files WHERE type = '月報')

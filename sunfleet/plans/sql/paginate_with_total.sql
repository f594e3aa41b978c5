-- Warnings 1001 to 1050 in id order, with the total and page count.
SELECT *, row_number() OVER (ORDER BY id) AS pos, count(*) OVER () AS total,
       CAST(ceil(count(*) OVER () / 50.0) AS BIGINT) AS page_total
FROM warn QUALIFY pos BETWEEN 1001 AND 1050

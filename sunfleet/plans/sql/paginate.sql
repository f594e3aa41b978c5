-- Warnings 1001 to 1050 in id order.
SELECT *, row_number() OVER (ORDER BY id) AS pos FROM warn QUALIFY pos BETWEEN 1001 AND 1050

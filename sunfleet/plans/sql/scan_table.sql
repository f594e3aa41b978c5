-- Every stored warning.
SELECT * FROM warn

-- The newest warning of each plant number; null plant numbers form one group.
SELECT DISTINCT ON (plant_no) * FROM warn ORDER BY plant_no, created_at DESC NULLS LAST, id DESC

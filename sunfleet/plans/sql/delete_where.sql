-- The ledger without rows whose warning time is after their send time.
SELECT * FROM notification WHERE NOT coalesce(created_at > sent_at, FALSE)

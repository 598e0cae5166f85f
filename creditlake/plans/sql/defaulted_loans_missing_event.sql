-- Status-1 loan rows with no default record.
SELECT * FROM loans l
WHERE l.loan_status = 1 AND NOT EXISTS (SELECT 1 FROM default_events e WHERE e.loan_id = l.loan_id)

-- Default records whose loan id matches no loan.
SELECT * FROM default_events e WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = e.loan_id)

-- Loan rows whose customer id is NULL or matches no borrower.
SELECT * FROM loans l WHERE NOT EXISTS (SELECT 1 FROM borrowers b WHERE b.customer_id = l.customer_id)

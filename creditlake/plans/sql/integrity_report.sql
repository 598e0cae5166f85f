-- Orphaned loans, defaulted loans without a record, and records without a loan.
SELECT 'Orphaned Loans' AS integrity_check,
       COUNT(*) AS issue_count FROM loans l WHERE NOT EXISTS (SELECT 1 FROM borrowers b WHERE b.customer_id = l.customer_id)
UNION ALL SELECT 'Loans with status=1 missing default record',
       COUNT(*) FROM loans l WHERE l.loan_status = 1 AND NOT EXISTS (SELECT 1 FROM default_events e WHERE e.loan_id = l.loan_id)
UNION ALL SELECT 'Defaults without matching loan',
       COUNT(*) FROM default_events e WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = e.loan_id)

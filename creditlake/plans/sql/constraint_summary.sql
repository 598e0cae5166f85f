-- Offending rows per declared key, reference and rule.
WITH ck AS (SELECT customer_id, COUNT(*) AS n FROM borrowers GROUP BY customer_id),
     lk AS (SELECT loan_id, COUNT(*) AS n FROM loans GROUP BY loan_id),
     dk AS (SELECT loan_id, COUNT(*) AS n FROM default_events GROUP BY loan_id)
SELECT 'customers_pkey' AS constraint_name, 'customers' AS table_name,
       CAST(COALESCE(SUM(n) FILTER (WHERE n > 1 OR customer_id IS NULL), 0) AS BIGINT) AS violations FROM ck
UNION ALL SELECT 'chk_income', 'customers', COUNT(*) FILTER (WHERE NOT (person_income >= 0)) FROM borrowers
UNION ALL SELECT 'chk_emp_length', 'customers', COUNT(*) FILTER (WHERE NOT (person_emp_length >= 0)) FROM borrowers
UNION ALL SELECT 'loans_pkey', 'loans', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1 OR loan_id IS NULL), 0) AS BIGINT) FROM lk
UNION ALL SELECT 'loans_customer_id_fkey', 'loans', COUNT(*) FROM loans
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM borrowers)
UNION ALL SELECT 'chk_loan_status', 'loans', COUNT(*) FILTER (WHERE NOT (loan_status IN (0, 1))) FROM loans
UNION ALL SELECT 'defaults_pkey', 'defaults', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1 OR loan_id IS NULL), 0) AS BIGINT) FROM dk
UNION ALL SELECT 'defaults_loan_id_fkey', 'defaults', COUNT(*) FROM default_events
  WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans)
UNION ALL SELECT 'defaults_customer_id_fkey', 'defaults', COUNT(*) FROM default_events
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM borrowers)

-- Rows where a declared value rule is false (NULL passes).
SELECT 'chk_income' AS rule_name, 'borrowers' AS table_name,
       COUNT(*) FILTER (WHERE NOT (person_income >= 0)) AS violations FROM borrowers
UNION ALL SELECT 'chk_emp_length', 'borrowers', COUNT(*) FILTER (WHERE NOT (person_emp_length >= 0)) FROM borrowers
UNION ALL SELECT 'chk_loan_status', 'loans', COUNT(*) FILTER (WHERE NOT (loan_status IN (0, 1))) FROM loans

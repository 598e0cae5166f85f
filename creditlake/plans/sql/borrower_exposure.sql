-- Loans, principal, defaults and origination span per customer.
SELECT customer_id, COUNT(*) AS loan_count, CAST(SUM(loan_amnt) AS DECIMAL(22,2)) AS total_amount,
       COUNT(*) FILTER (WHERE loan_status = 1) AS defaulted_loans,
       MIN(origination_date) AS first_origination, MAX(origination_date) AS last_origination
FROM loans WHERE customer_id IS NOT NULL GROUP BY customer_id

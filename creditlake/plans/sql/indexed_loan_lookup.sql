SELECT 'customer' AS lookup, * FROM loans WHERE customer_id = (SELECT min(customer_id) FROM loans WHERE customer_id > 1)
UNION ALL
SELECT 'intent', * FROM loans WHERE loan_intent = 'VENTURE'

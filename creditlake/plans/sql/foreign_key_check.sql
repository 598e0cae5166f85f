-- Non-NULL child key values with no parent row, per reference.
SELECT 'loans' AS child_table, 'customer_id' AS child_column, customer_id AS key_value, COUNT(*) AS row_count
FROM loans WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM borrowers)
GROUP BY customer_id
UNION ALL
SELECT 'default_events', 'loan_id', loan_id, COUNT(*)
FROM default_events WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans) GROUP BY loan_id
UNION ALL
SELECT 'default_events', 'customer_id', customer_id, COUNT(*)
FROM default_events WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM borrowers)
GROUP BY customer_id

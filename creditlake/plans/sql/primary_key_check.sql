-- Key values held by several rows, or NULL, per keyed table.
SELECT 'borrowers' AS table_name, customer_id AS key_value, COUNT(*) AS row_count FROM borrowers
  GROUP BY customer_id HAVING COUNT(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'loans', loan_id, COUNT(*) FROM loans GROUP BY loan_id HAVING COUNT(*) > 1 OR loan_id IS NULL
UNION ALL
SELECT 'default_events', loan_id, COUNT(*) FROM default_events GROUP BY loan_id HAVING COUNT(*) > 1 OR loan_id IS NULL

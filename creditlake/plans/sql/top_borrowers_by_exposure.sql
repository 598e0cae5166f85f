-- The hundred customers with the largest total principal, ties to the smaller id.
WITH c AS (
  SELECT customer_id, CAST(SUM(loan_amnt) AS DECIMAL(22,2)) AS total_amount, COUNT(*) AS loan_count
  FROM loans WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING SUM(loan_amnt) IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS exposure_rank,
       customer_id, total_amount, loan_count
FROM c ORDER BY exposure_rank LIMIT 100

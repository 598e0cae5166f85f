-- Exact distinct customers per grade; the job's estimate must lie within its error bound of this.
SELECT loan_grade, COUNT(*) AS loan_count, COUNT(DISTINCT customer_id) AS approx_unique_customers
FROM loans GROUP BY loan_grade

-- One-row portfolio summary.
WITH g AS (
  SELECT COUNT(*) AS n, COUNT(DISTINCT customer_id) AS customers,
         SUM(CAST(loan_amnt * 100 AS HUGEINT)) AS amt_cents, COUNT(loan_amnt) AS amt_n,
         SUM(CAST(loan_int_rate * 100 AS HUGEINT)) AS rate_cents, COUNT(loan_int_rate) AS rate_n,
         SUM(loan_status) AS defaults
  FROM loans)
SELECT CAST(n AS BIGINT) AS total_loans, CAST(customers AS BIGINT) AS unique_customers,
       CAST(SIGN(amt_cents) * ((2 * ABS(amt_cents) + 100) // 200) AS DECIMAL(22,0)) AS total_loan_volume,
       CAST(SIGN(amt_cents) * ((2 * ABS(amt_cents) + 100 * amt_n) // (200 * amt_n)) AS DECIMAL(12,0)) AS avg_loan_size,
       CAST(defaults AS BIGINT) AS total_defaults,
       CAST(((20000 * defaults + n) // (2 * n)) / 100.0 AS DECIMAL(7,2)) AS overall_default_rate,
       CAST(SIGN(rate_cents) * ((2 * ABS(rate_cents) + rate_n) // (2 * rate_n)) / 100.0 AS DECIMAL(5,2)) AS avg_interest_rate
FROM g

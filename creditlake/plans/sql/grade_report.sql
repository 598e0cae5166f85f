-- Loan-grade report; means and rates rounded half away from zero in integer cents.
WITH g AS (
  SELECT loan_grade, COUNT(*) AS n,
         SUM(CAST(loan_amnt * 100 AS HUGEINT)) AS amt_cents, COUNT(loan_amnt) AS amt_n,
         SUM(CAST(loan_int_rate * 100 AS HUGEINT)) AS rate_cents, COUNT(loan_int_rate) AS rate_n,
         SUM(loan_status) AS defaults
  FROM loans GROUP BY loan_grade)
SELECT loan_grade, CAST(n AS BIGINT) AS loan_count,
       CAST(SIGN(amt_cents) * ((2 * ABS(amt_cents) + 100 * amt_n) // (200 * amt_n)) AS DECIMAL(12,0)) AS avg_loan_amount,
       CAST(SIGN(rate_cents) * ((2 * ABS(rate_cents) + rate_n) // (2 * rate_n)) / 100.0 AS DECIMAL(5,2)) AS avg_interest_rate,
       CAST(defaults AS BIGINT) AS total_defaults,
       CAST(((20000 * defaults + n) // (2 * n)) / 100.0 AS DECIMAL(7,2)) AS default_rate_pct
FROM g ORDER BY loan_grade NULLS LAST

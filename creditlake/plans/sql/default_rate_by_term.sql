-- Loan count, mean payment and default rate per stored term.
WITH g AS (
  SELECT loan_term_months, COUNT(*) AS n, SUM(CAST(monthly_payment * 100 AS HUGEINT)) AS pay_cents,
         COUNT(monthly_payment) AS pay_n, SUM(loan_status) AS defaults
  FROM loans GROUP BY loan_term_months)
SELECT loan_term_months, CAST(n AS BIGINT) AS loan_count,
       CAST(SIGN(pay_cents) * ((2 * ABS(pay_cents) + pay_n) // (2 * pay_n)) / 100.0 AS DECIMAL(12,2)) AS avg_monthly_payment,
       CAST(defaults AS BIGINT) AS total_defaults,
       CAST(((20000 * defaults + n) // (2 * n)) / 100.0 AS DECIMAL(7,2)) AS default_rate_pct
FROM g

-- Daily originations and defaults with running totals and running default rate.
WITH d AS (
  SELECT origination_date, COUNT(*) AS loans_originated,
         COUNT(*) FILTER (WHERE loan_status = 1) AS defaulted_loans
  FROM loans WHERE origination_date IS NOT NULL GROUP BY 1),
c AS (
  SELECT *, CAST(SUM(loans_originated) OVER (ORDER BY origination_date) AS BIGINT) AS cumulative_loans,
         CAST(SUM(defaulted_loans) OVER (ORDER BY origination_date) AS BIGINT) AS cumulative_defaults
  FROM d)
SELECT origination_date, loans_originated, defaulted_loans, cumulative_loans, cumulative_defaults,
       CAST(((20000 * cumulative_defaults + cumulative_loans) // (2 * cumulative_loans)) / 100.0 AS DECIMAL(7,2))
         AS cumulative_default_rate_pct
FROM c

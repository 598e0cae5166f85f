-- Loan volume and default rate per tenth of loan-to-income ratio; a NULL ratio is its own band.
SELECT CAST(FLOOR(loan_percent_income * 10) / 10 AS DECIMAL(6,1)) AS income_share_band,
       COUNT(*) AS loan_count, CAST(SUM(loan_amnt) AS DECIMAL(22,2)) AS total_loan_amount,
       CAST(SUM(loan_status) AS BIGINT) AS total_defaults,
       CAST(((20000 * SUM(loan_status) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(7,2)) AS default_rate_pct
FROM loans GROUP BY 1

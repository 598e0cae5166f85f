-- Loan volume and default rate per stated purpose, labels compared exactly.
SELECT loan_intent, COUNT(*) AS loan_count, CAST(SUM(loan_amnt) AS DECIMAL(22,2)) AS total_loan_amount,
       CAST(SUM(loan_status) AS BIGINT) AS total_defaults,
       CAST(((20000 * SUM(loan_status) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(7,2)) AS default_rate_pct
FROM loans GROUP BY loan_intent

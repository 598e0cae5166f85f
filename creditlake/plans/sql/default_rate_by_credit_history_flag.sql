-- Loans paired with every borrower row of their customer id, grouped by historical_default.
SELECT b.historical_default, COUNT(*) AS loan_count, CAST(SUM(l.loan_status) AS BIGINT) AS total_defaults,
       CAST(((20000 * SUM(l.loan_status) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(7,2)) AS default_rate_pct
FROM loans l JOIN borrowers b ON l.customer_id = b.customer_id
GROUP BY b.historical_default

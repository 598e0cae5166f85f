-- Default rate per origination year and grade.
SELECT CAST(year(origination_date) AS INTEGER) AS origination_year, loan_grade, COUNT(*) AS loan_count,
       CAST(SUM(loan_status) AS BIGINT) AS total_defaults,
       CAST(((20000 * SUM(loan_status) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(7,2)) AS default_rate_pct
FROM loans GROUP BY 1, 2

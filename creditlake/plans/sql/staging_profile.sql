-- Row count, ranges, total defaults and default rate of the staged applications.
SELECT COUNT(*) AS total_records, MIN(person_age) AS min_age, MAX(person_age) AS max_age,
       MIN(loan_amnt) AS min_loan, MAX(loan_amnt) AS max_loan,
       CAST(SUM(loan_status) AS BIGINT) AS total_defaults,
       CAST(((20000 * SUM(loan_status) + COUNT(*)) // (2 * NULLIF(COUNT(*), 0))) / 100.0 AS DECIMAL(7,2))
         AS default_rate_pct
FROM loan_applications

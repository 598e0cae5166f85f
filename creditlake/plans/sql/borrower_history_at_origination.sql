-- Each loan against all loans and default records of its customer before its own day.
WITH days AS (
    SELECT DISTINCT customer_id, origination_date FROM loans
    WHERE customer_id IS NOT NULL AND origination_date IS NOT NULL
),
earlier AS (
    SELECT d.customer_id, d.origination_date, count(l.loan_id) AS n, sum(l.loan_amnt) AS amount
    FROM days d LEFT JOIN loans l ON l.customer_id = d.customer_id AND l.origination_date < d.origination_date
    GROUP BY ALL
),
known AS (
    SELECT d.customer_id, d.origination_date, count(DISTINCT e.loan_id) AS n
    FROM days d LEFT JOIN default_events e
      ON e.customer_id = d.customer_id AND e.recorded_at < CAST(d.origination_date AS TIMESTAMP)
    GROUP BY ALL
)
SELECT l.loan_id, l.customer_id, l.origination_date, e.n AS prior_loans,
       CASE WHEN e.n IS NOT NULL THEN coalesce(e.amount, 0) END AS prior_amount, k.n AS known_defaults
FROM loans l
LEFT JOIN earlier e ON e.customer_id = l.customer_id AND e.origination_date = l.origination_date
LEFT JOIN known k ON k.customer_id = l.customer_id AND k.origination_date = l.origination_date

-- Summary-view rows per loan age in months as of today.
WITH j AS (
  SELECT l.loan_status, CAST(l.origination_date AS TIMESTAMP) AS s,
         CASE WHEN l.loan_status = 1 AND e.default_date IS NOT NULL THEN e.default_date
              ELSE CAST(current_date AS TIMESTAMP) END AS t
  FROM loans l JOIN borrowers b ON l.customer_id = b.customer_id
  LEFT JOIN default_events e ON e.loan_id = l.loan_id),
m AS (
  SELECT *, CASE WHEN t >= s THEN date_part('year', age(t, s)) * 12 + date_part('month', age(t, s))
                 ELSE -(date_part('year', age(s, t)) * 12 + date_part('month', age(s, t))) END AS total_months
  FROM j)
SELECT CAST(total_months - 12 * trunc(total_months / 12) AS INTEGER) AS loan_age_months, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE loan_status = 1) AS defaulted_rows
FROM m GROUP BY 1

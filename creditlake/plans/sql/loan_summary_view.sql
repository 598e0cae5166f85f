-- Loans with their customers, optional default records and the months part of their age as of today.
WITH j AS (
  SELECT l.loan_id, l.customer_id, b.person_age, b.person_income, b.person_home_ownership, b.person_emp_length,
         b.credit_history_length, b.historical_default, b.region, l.loan_amnt, l.loan_intent, l.loan_grade,
         l.loan_int_rate, l.loan_percent_income, l.loan_status, l.origination_date, l.loan_term_months,
         l.monthly_payment, e.default_date, e.outstanding_balance, e.recovered_amount, e.recovery_status,
         CAST(l.origination_date AS TIMESTAMP) AS s,
         CASE WHEN l.loan_status = 1 AND e.default_date IS NOT NULL THEN e.default_date
              ELSE CAST(current_date AS TIMESTAMP) END AS t
  FROM loans l JOIN borrowers b ON l.customer_id = b.customer_id
  LEFT JOIN default_events e ON e.loan_id = l.loan_id),
m AS (
  SELECT *, CASE WHEN t >= s THEN date_part('year', age(t, s)) * 12 + date_part('month', age(t, s))
                 ELSE -(date_part('year', age(s, t)) * 12 + date_part('month', age(s, t))) END AS total_months
  FROM j)
SELECT * EXCLUDE (s, t, total_months),
       CAST(total_months - 12 * trunc(total_months / 12) AS INTEGER) AS loan_age_months
FROM m

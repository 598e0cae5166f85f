-- Whole calendar months from origination to default per term, over record-loan pairs.
WITH p AS (
  SELECT l.loan_term_months, CAST(l.origination_date AS TIMESTAMP) AS s, e.default_date AS t
  FROM default_events e JOIN loans l ON e.loan_id = l.loan_id
  WHERE e.default_date IS NOT NULL AND l.origination_date IS NOT NULL)
SELECT loan_term_months,
       CAST(CASE WHEN t >= s THEN date_part('year', age(t, s)) * 12 + date_part('month', age(t, s))
                 ELSE -(date_part('year', age(s, t)) * 12 + date_part('month', age(s, t))) END AS INTEGER)
         AS months_to_default,
       COUNT(*) AS record_count
FROM p GROUP BY 1, 2

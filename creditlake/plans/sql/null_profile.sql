-- Missing values per profiled column, as counts and percentages of all rows.
WITH t AS (SELECT COUNT(*) AS n, COUNT(*) - COUNT(person_age) AS a, COUNT(*) - COUNT(person_income) AS i,
                  COUNT(*) - COUNT(person_emp_length) AS e, COUNT(*) - COUNT(loan_int_rate) AS r
           FROM loan_applications),
u AS (SELECT 'person_age' AS column_name, a AS null_count, n FROM t
      UNION ALL SELECT 'person_income', i, n FROM t
      UNION ALL SELECT 'person_emp_length', e, n FROM t
      UNION ALL SELECT 'loan_int_rate', r, n FROM t)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       CAST(((20000 * null_count + n) // (2 * NULLIF(n, 0))) / 100.0 AS DECIMAL(5,2)) AS null_pct
FROM u

-- Every stored spelling of the categorical columns with its count and share of all rows.
WITH v AS (
  SELECT 'person_home_ownership' AS column_name, person_home_ownership AS value FROM loan_applications
  UNION ALL SELECT 'loan_intent', loan_intent FROM loan_applications
  UNION ALL SELECT 'loan_grade', loan_grade FROM loan_applications
  UNION ALL SELECT 'cb_person_default_on_file', cb_person_default_on_file FROM loan_applications),
n AS (SELECT COUNT(*) AS n FROM loan_applications)
SELECT column_name, value, COUNT(*) AS row_count,
       CAST(((20000 * COUNT(*) + ANY_VALUE(n.n)) // (2 * ANY_VALUE(n.n))) / 100.0 AS DECIMAL(5,2)) AS pct
FROM v CROSS JOIN n GROUP BY column_name, value

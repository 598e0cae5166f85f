-- Text values longer than their declared column length, counted in code points.
WITH t AS (
  SELECT COUNT(*) FILTER (WHERE length(person_home_ownership) > 20) AS v1, MAX(length(person_home_ownership)) AS l1,
         COUNT(*) FILTER (WHERE length(loan_intent) > 50) AS v2, MAX(length(loan_intent)) AS l2,
         COUNT(*) FILTER (WHERE length(loan_grade) > 5) AS v3, MAX(length(loan_grade)) AS l3,
         COUNT(*) FILTER (WHERE length(cb_person_default_on_file) > 1) AS v4, MAX(length(cb_person_default_on_file)) AS l4
  FROM loan_applications)
SELECT 'person_home_ownership' AS column_name, 20 AS max_length, v1 AS violations, CAST(l1 AS INTEGER) AS longest FROM t
UNION ALL SELECT 'loan_intent', 50, v2, CAST(l2 AS INTEGER) FROM t
UNION ALL SELECT 'loan_grade', 5, v3, CAST(l3 AS INTEGER) FROM t
UNION ALL SELECT 'cb_person_default_on_file', 1, v4, CAST(l4 AS INTEGER) FROM t

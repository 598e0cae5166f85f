-- Each table's rows lose, in turn, those that get an outcome; what is left is judged on.
WITH c1 AS (SELECT DISTINCT * FROM borrowers),
c2 AS (SELECT * FROM c1 WHERE coalesce(person_income >= 0, true) AND coalesce(person_emp_length >= 0, true)),
c3 AS (SELECT * FROM c2 QUALIFY count(*) OVER (PARTITION BY customer_id) = 1),
l1 AS (SELECT DISTINCT * FROM loans),
l2 AS (SELECT * FROM l1 WHERE coalesce(loan_status IN (0, 1), true)),
l3 AS (SELECT * FROM l2 QUALIFY count(*) OVER (PARTITION BY loan_id) = 1),
l4 AS (SELECT * FROM l3 WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM c3)),
d1 AS (SELECT DISTINCT * FROM default_events),
d2 AS (SELECT * FROM d1 QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY loan_id)),
d3 AS (SELECT * FROM d2 QUALIFY count(*) OVER (PARTITION BY loan_id) = 1),
d4 AS (SELECT * FROM d3 WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM c3))
                          AND loan_id IN (SELECT loan_id FROM l4)),
n AS (
    SELECT (SELECT count(*) FROM borrowers) AS c0, (SELECT count(*) FROM c1) AS c1, (SELECT count(*) FROM c2) AS c2, (SELECT count(*) FROM c3) AS c3,
           (SELECT count(*) FROM loans) AS l0, (SELECT count(*) FROM l1) AS l1, (SELECT count(*) FROM l2) AS l2, (SELECT count(*) FROM l3) AS l3,
           (SELECT count(*) FROM l4) AS l4, (SELECT count(*) FROM default_events) AS d0, (SELECT count(*) FROM d1) AS d1,
           (SELECT count(*) FROM d2) AS d2, (SELECT count(*) FROM d3) AS d3, (SELECT count(*) FROM d4) AS d4
),
counts AS (
    SELECT 'customers' AS table_name, 'REPEATED' AS outcome, c0 - c1 AS row_count FROM n
    UNION ALL SELECT 'customers', 'BROKEN_RULE', c1 - c2 FROM n
    UNION ALL SELECT 'customers', 'CONFLICTING_KEY', c2 - c3 FROM n
    UNION ALL SELECT 'customers', 'PUBLISHED', c3 FROM n
    UNION ALL SELECT 'loans', 'REPEATED', l0 - l1 FROM n
    UNION ALL SELECT 'loans', 'BROKEN_RULE', l1 - l2 FROM n
    UNION ALL SELECT 'loans', 'CONFLICTING_KEY', l2 - l3 FROM n
    UNION ALL SELECT 'loans', 'MISSING_REFERENCE', l3 - l4 FROM n
    UNION ALL SELECT 'loans', 'PUBLISHED', l4 FROM n
    UNION ALL SELECT 'defaults', 'REPEATED', d0 - d1 FROM n
    UNION ALL SELECT 'defaults', 'SUPERSEDED', d1 - d2 FROM n
    UNION ALL SELECT 'defaults', 'CONFLICTING_KEY', d2 - d3 FROM n
    UNION ALL SELECT 'defaults', 'MISSING_REFERENCE', d3 - d4 FROM n
    UNION ALL SELECT 'defaults', 'PUBLISHED', d4 FROM n
)
SELECT table_name, outcome, row_count FROM counts WHERE row_count > 0

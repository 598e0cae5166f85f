WITH staged AS (SELECT * FROM loan_applications WHERE loan_status IN (0, 1)),
numbers AS (
    SELECT 'person_age' AS attribute, loan_status, CAST(person_age AS DECIMAL(14, 4)) AS v FROM staged
    UNION ALL SELECT 'person_income' AS attribute, loan_status, CAST(person_income AS DECIMAL(14, 4)) AS v FROM staged
    UNION ALL SELECT 'person_emp_length' AS attribute, loan_status, CAST(person_emp_length AS DECIMAL(14, 4)) AS v FROM staged
    UNION ALL SELECT 'loan_amnt' AS attribute, loan_status, CAST(loan_amnt AS DECIMAL(14, 4)) AS v FROM staged
    UNION ALL SELECT 'loan_int_rate' AS attribute, loan_status, CAST(loan_int_rate AS DECIMAL(14, 4)) AS v FROM staged
    UNION ALL SELECT 'loan_percent_income' AS attribute, loan_status, CAST(loan_percent_income AS DECIMAL(14, 4)) AS v FROM staged
    UNION ALL SELECT 'cb_person_cred_hist_length' AS attribute, loan_status, CAST(cb_person_cred_hist_length AS DECIMAL(14, 4)) AS v FROM staged
),
texts AS (
    SELECT 'person_home_ownership' AS attribute, loan_status, person_home_ownership AS v FROM staged
    UNION ALL SELECT 'loan_intent' AS attribute, loan_status, loan_intent AS v FROM staged
    UNION ALL SELECT 'loan_grade' AS attribute, loan_status, loan_grade AS v FROM staged
    UNION ALL SELECT 'cb_person_default_on_file' AS attribute, loan_status, cb_person_default_on_file AS v FROM staged
),
banded AS (
    SELECT attribute, loan_status, v, CASE WHEN v IS NULL THEN 'NULL' ELSE CAST(
        1 + 10 * (rank() OVER (PARTITION BY attribute ORDER BY v NULLS LAST) - 1) // count(v) OVER (PARTITION BY attribute) AS VARCHAR) END AS band
    FROM numbers
    UNION ALL
    SELECT attribute, loan_status, NULL, coalesce(regexp_replace(upper(v), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), 'NULL') FROM texts
),
counted AS (
    SELECT attribute, band, min(v) AS from_value, max(v) AS to_value, count(*) AS applications, CAST(sum(loan_status) AS BIGINT) AS defaults
    FROM banded GROUP BY attribute, band
),
shares AS (
    SELECT *, greatest((applications - defaults) / (SELECT count(*) FROM staged WHERE loan_status = 0), 0.0001::DOUBLE) AS g,
           greatest(defaults / (SELECT count(*) FROM staged WHERE loan_status = 1), 0.0001::DOUBLE) AS d
    FROM counted
)
SELECT attribute, band, from_value, to_value, applications, defaults, ln(g / d) AS weight_of_evidence,
       sum((g - d) * ln(g / d)) OVER (PARTITION BY attribute) AS information_value
FROM shares

-- One row for each loan and age at which it was observed, then for each running loan and later age.
WITH latest AS (
    SELECT loan_id, default_date FROM default_events
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC, default_date DESC NULLS LAST) = 1
),
book AS (
    SELECT l.loan_id, loan_grade AS g, loan_term_months AS t, CAST(monthly_payment AS DOUBLE) AS payment,
           date_diff('month', origination_date, DATE '2024-12-01') AS age,
           CASE WHEN loan_status = 1 THEN date_diff('month', origination_date, CAST(default_date AS DATE)) END AS default_age
    FROM loans l LEFT JOIN latest d ON d.loan_id = l.loan_id
    WHERE origination_date < DATE '2025-01-01' AND monthly_payment IS NOT NULL
      AND (loan_status IS DISTINCT FROM 1 OR default_date IS NOT NULL)
),
observed AS (SELECT g, t, default_age, unnest(range(1, least(t, coalesce(default_age, t), age) + 1)) AS a FROM book),
hazards AS (SELECT g, t, a, count(*) FILTER (default_age = a) / count(*) AS h FROM observed GROUP BY g, t, a),
running AS (SELECT * FROM book WHERE age < t AND (default_age IS NULL OR default_age > age)),
paths AS (
    SELECT r.g, r.t, r.age, h.h, h.t - h.a AS unpaid,
           coalesce(product(1 - h.h) OVER (PARTITION BY r.g, r.t, r.age ORDER BY h.a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS alive
    FROM (SELECT DISTINCT g, t, age FROM running) r JOIN hazards h ON h.g IS NOT DISTINCT FROM r.g AND h.t = r.t AND h.a > r.age
),
ahead AS (SELECT g, t, age, sum(alive * h) AS p, sum(alive * h * unpaid) AS unpaid FROM paths GROUP BY g, t, age)
SELECT loan_id, coalesce(p, 0.0) AS default_probability, payment * coalesce(unpaid, 0.0) AS expected_default_amount
FROM running r LEFT JOIN ahead a ON a.g IS NOT DISTINCT FROM r.g AND a.t = r.t AND a.age = r.age

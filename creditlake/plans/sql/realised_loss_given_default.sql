WITH latest AS (
    SELECT loan_id, default_date, outstanding_balance FROM default_events
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC, default_date DESC NULLS LAST, outstanding_balance DESC NULLS LAST) = 1
),
rated AS (
    SELECT *, coalesce((SELECT max(coalesce(loan_int_rate, 10.00)) FROM loans l WHERE l.loan_id = d.loan_id), 10.00) AS rate
    FROM latest d WHERE default_date IS NOT NULL AND outstanding_balance > 0
),
paid AS (SELECT DISTINCT ON (payment_id) * FROM recovery_payments WHERE loan_id IS NOT NULL AND paid_at IS NOT NULL AND amount IS NOT NULL),
present AS (
    SELECT r.loan_id, sum(CAST(p.amount AS DOUBLE) / pow(1 + CAST(r.rate AS DOUBLE) / 100,
           greatest(0, date_diff('day', CAST(r.default_date AS DATE), CAST(p.paid_at AS DATE))) / 365.0)) AS value
    FROM rated r JOIN paid p ON p.loan_id = r.loan_id GROUP BY r.loan_id
)
SELECT r.loan_id, r.default_date, r.outstanding_balance, r.rate AS discount_rate, coalesce(v.value, 0.0) AS recovered_value,
       1 - coalesce(v.value, 0.0) / CAST(r.outstanding_balance AS DOUBLE) AS loss_given_default
FROM rated r LEFT JOIN present v ON v.loan_id = r.loan_id

-- The latest record of every loan against a sum of its payments up to that record.
WITH paid AS (SELECT payment_id, any_value(loan_id) AS loan_id, any_value(paid_at) AS paid_at, any_value(amount) AS amount
              FROM recovery_payments GROUP BY payment_id),
latest AS (
    SELECT loan_id, recorded_at, coalesce(recovered_amount, 0) AS recorded_amount FROM default_events
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC, coalesce(recovered_amount, 0) DESC) = 1
),
compared AS (
    SELECT l.loan_id, l.recorded_amount,
           coalesce((SELECT sum(p.amount) FROM paid p WHERE p.loan_id = l.loan_id AND p.paid_at <= l.recorded_at), 0) AS booked_amount
    FROM latest l
)
SELECT loan_id, 'AMOUNT_DIFFERS' AS issue, recorded_amount, booked_amount, recorded_amount - booked_amount AS difference
FROM compared WHERE recorded_amount <> booked_amount
UNION ALL
SELECT loan_id, 'NO_DEFAULT_RECORD', NULL, coalesce(sum(amount), 0), NULL FROM paid p
WHERE NOT EXISTS (SELECT 1 FROM default_events e WHERE e.loan_id = p.loan_id)
GROUP BY loan_id

-- The most recently written record per loan; ties on time go to the larger record, NULL fields counting as smallest.
SELECT loan_id, customer_id, default_date, outstanding_balance, recovered_amount, recovery_status, recorded_at
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY loan_id
        ORDER BY recorded_at DESC, customer_id DESC NULLS LAST, default_date DESC NULLS LAST,
                 outstanding_balance DESC NULLS LAST, recovered_amount DESC NULLS LAST,
                 recovery_status DESC NULLS LAST) AS rn
      FROM default_events)
WHERE rn = 1

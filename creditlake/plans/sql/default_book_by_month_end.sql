-- For each month end, the last record of every loan among those written by then.
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(recorded_at)), date_trunc('month', max(recorded_at)), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM default_events
),
states AS (
    SELECT m, loan_id, recorded_at, outstanding_balance, recovered_amount,
           min(recorded_at) OVER (PARTITION BY m, loan_id) AS first_at,
           row_number() OVER (PARTITION BY m, loan_id ORDER BY recorded_at DESC, outstanding_balance DESC NULLS LAST,
                              recovered_amount DESC NULLS LAST) AS n
    FROM months JOIN default_events ON recorded_at < m + INTERVAL 1 MONTH
)
SELECT last_day(m) AS month_end, count(*) AS known_loans, count(*) FILTER (first_at >= m) AS new_loans,
       count(*) FILTER (first_at < m AND recorded_at >= m) AS updated_loans,
       sum(outstanding_balance) AS total_outstanding, sum(recovered_amount) AS total_recovered
FROM states WHERE n = 1 GROUP BY m

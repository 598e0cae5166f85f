-- One row for each instalment of each loan, then summed by month.
WITH latest AS (
    SELECT loan_id, default_date FROM default_events
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC, default_date DESC NULLS LAST) = 1
),
instalments AS (
    SELECT date_trunc('month', l.origination_date) + to_months(CAST(k AS INTEGER)) AS due, l.monthly_payment AS p,
           coalesce(l.loan_status = 1 AND date_trunc('month', l.origination_date) + to_months(CAST(k AS INTEGER)) > date_trunc('month', d.default_date), false) AS missed
    FROM (SELECT *, unnest(range(1, loan_term_months + 1)) AS k FROM loans
          WHERE origination_date IS NOT NULL AND monthly_payment IS NOT NULL) l
    LEFT JOIN latest d ON d.loan_id = l.loan_id
),
months AS (SELECT unnest(generate_series(min(due), max(due), INTERVAL 1 MONTH)) AS m FROM instalments),
flows AS (
    SELECT m, count(*) FILTER (due IS NOT NULL AND NOT missed) AS n, coalesce(sum(p) FILTER (NOT missed), 0) AS expected,
           coalesce(sum(p) FILTER (missed), 0) AS missed
    FROM months LEFT JOIN instalments ON due = m GROUP BY m
)
SELECT CAST(m AS DATE) AS due_month, n AS paying_loans, expected AS expected_amount, missed AS missed_amount,
       coalesce(sum(expected) OVER (ORDER BY m ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS remaining_amount
FROM flows

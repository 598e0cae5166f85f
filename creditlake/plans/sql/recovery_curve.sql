-- Months since default by calendar fields; rates rounded in integer cents.
WITH latest AS (
    SELECT loan_id, default_date, outstanding_balance FROM default_events
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC, default_date DESC NULLS LAST, outstanding_balance DESC NULLS LAST) = 1
),
defaults AS (SELECT *, year(default_date) AS y FROM latest WHERE default_date IS NOT NULL AND outstanding_balance IS NOT NULL),
paid AS (SELECT DISTINCT ON (payment_id) * FROM recovery_payments WHERE loan_id IS NOT NULL AND paid_at IS NOT NULL AND amount IS NOT NULL),
months AS (
    SELECT d.y, p.amount, greatest(0, 12 * (year(p.paid_at) - year(d.default_date)) + month(p.paid_at) - month(d.default_date)
           - CASE WHEN (day(p.paid_at), CAST(p.paid_at AS TIME)) < (day(d.default_date), CAST(d.default_date AS TIME)) THEN 1 ELSE 0 END) AS m
    FROM paid p JOIN defaults d ON d.loan_id = p.loan_id
),
years AS (SELECT y, count(*) AS n, sum(outstanding_balance) AS balance FROM defaults GROUP BY y),
grid AS (SELECT y, n, balance, unnest(range(0, coalesce((SELECT max(m) FROM months WHERE months.y = years.y), 0) + 1)) AS m FROM years),
curve AS (
    SELECT g.y, g.m, g.n, g.balance, coalesce((SELECT sum(amount) FROM months x WHERE x.y = g.y AND x.m = g.m), 0) AS recovered,
           coalesce((SELECT sum(amount) FROM months x WHERE x.y = g.y AND x.m <= g.m), 0) AS so_far
    FROM grid g
)
SELECT y AS default_year, CAST(m AS INTEGER) AS months_since_default, n AS defaulted_loans, balance AS defaulted_balance, recovered,
       so_far AS cumulative_recovered,
       CASE WHEN balance <> 0 THEN
           CAST(sign(so_far) * ((CAST(abs(so_far) * 100 AS HUGEINT) * 20000 + CAST(balance * 100 AS HUGEINT)) // (2 * CAST(balance * 100 AS HUGEINT))) / 100.0 AS DECIMAL(9,2))
       END AS recovery_rate_pct
FROM curve

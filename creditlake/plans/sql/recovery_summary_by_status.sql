-- Balances, recoveries and recovery rate per recovery status; the rate uses rows with both amounts.
WITH g AS (
  SELECT recovery_status, COUNT(*) AS n, SUM(outstanding_balance) AS o, SUM(recovered_amount) AS r,
         SUM(CASE WHEN outstanding_balance IS NOT NULL AND recovered_amount IS NOT NULL
                  THEN CAST(outstanding_balance * 100 AS HUGEINT) END) AS ob,
         SUM(CASE WHEN outstanding_balance IS NOT NULL AND recovered_amount IS NOT NULL
                  THEN CAST(recovered_amount * 100 AS HUGEINT) END) AS rb
  FROM default_events GROUP BY recovery_status)
SELECT recovery_status, CAST(n AS BIGINT) AS record_count, CAST(o AS DECIMAL(22,2)) AS total_outstanding,
       CAST(r AS DECIMAL(22,2)) AS total_recovered,
       CAST(SIGN(rb) * SIGN(ob) * ((2 * ABS(10000 * rb) + ABS(ob)) // (2 * NULLIF(ABS(ob), 0))) / 100.0
            AS DECIMAL(9,2)) AS recovery_rate_pct
FROM g

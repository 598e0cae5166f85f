-- Default records paired with every borrower row of their customer id, per region.
WITH p AS (
  SELECT b.region, e.outstanding_balance, e.recovered_amount
  FROM default_events e JOIN borrowers b ON e.customer_id = b.customer_id),
g AS (
  SELECT region, COUNT(*) AS n, SUM(outstanding_balance) AS o, SUM(recovered_amount) AS r,
         SUM(CASE WHEN outstanding_balance IS NOT NULL AND recovered_amount IS NOT NULL
                  THEN CAST(outstanding_balance * 100 AS HUGEINT) END) AS ob,
         SUM(CASE WHEN outstanding_balance IS NOT NULL AND recovered_amount IS NOT NULL
                  THEN CAST(recovered_amount * 100 AS HUGEINT) END) AS rb
  FROM p GROUP BY region)
SELECT region, CAST(n AS BIGINT) AS default_records, CAST(o AS DECIMAL(22,2)) AS total_outstanding,
       CAST(r AS DECIMAL(22,2)) AS total_recovered,
       CAST(SIGN(rb) * SIGN(ob) * ((2 * ABS(10000 * rb) + ABS(ob)) // (2 * NULLIF(ABS(ob), 0))) / 100.0
            AS DECIMAL(9,2)) AS recovery_rate_pct
FROM g

-- Records and balance per calendar month of default with a running record count.
WITH m AS (
  SELECT CAST(date_trunc('month', default_date) AS DATE) AS default_month, COUNT(*) AS default_records,
         CAST(SUM(outstanding_balance) AS DECIMAL(22,2)) AS total_outstanding
  FROM default_events WHERE default_date IS NOT NULL GROUP BY 1)
SELECT default_month, default_records, total_outstanding,
       CAST(SUM(default_records) OVER (ORDER BY default_month) AS BIGINT) AS cumulative_records
FROM m

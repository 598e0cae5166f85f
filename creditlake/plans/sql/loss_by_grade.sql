-- Default records paired with every loan row of their loan id, per grade.
SELECT l.loan_grade, COUNT(*) AS default_records,
       CAST(SUM(e.outstanding_balance) AS DECIMAL(22,2)) AS total_outstanding,
       CAST(SUM(e.recovered_amount) AS DECIMAL(22,2)) AS total_recovered,
       CAST(SUM(e.outstanding_balance - e.recovered_amount) AS DECIMAL(22,2)) AS net_loss
FROM default_events e JOIN loans l ON e.loan_id = l.loan_id
GROUP BY l.loan_grade

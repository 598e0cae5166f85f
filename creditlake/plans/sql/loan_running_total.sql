-- Cumulative principal in loan id order; rows sharing an id share one total.
SELECT loan_id, loan_amnt,
       CAST(SUM(loan_amnt) OVER (ORDER BY loan_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
         AS running_total
FROM loans

-- Loans ranked by interest rate descending (NULL first) within their grade.
SELECT loan_id, loan_grade, loan_int_rate,
       RANK() OVER (PARTITION BY loan_grade ORDER BY loan_int_rate DESC NULLS FIRST) AS rate_rank
FROM loans

-- Loans whose stored term or payment disagrees with the amount-band rules; payment rounded in cents.
WITH x AS (
  SELECT loan_id, loan_amnt, loan_term_months, monthly_payment,
         CASE WHEN loan_amnt < 5000 THEN 12 WHEN loan_amnt < 10000 THEN 24 WHEN loan_amnt < 20000 THEN 36 ELSE 60 END
           AS expected_term
  FROM loans),
y AS (
  SELECT *, CAST(SIGN(loan_amnt) * ((2 * ABS(CAST(loan_amnt * 100 AS HUGEINT)) + expected_term) // (2 * expected_term))
                 / 100.0 AS DECIMAL(12,2)) AS expected_payment
  FROM x)
SELECT loan_id, loan_amnt, loan_term_months, CAST(expected_term AS INTEGER) AS expected_term, monthly_payment,
       expected_payment
FROM y
WHERE loan_term_months IS DISTINCT FROM expected_term OR monthly_payment IS DISTINCT FROM expected_payment

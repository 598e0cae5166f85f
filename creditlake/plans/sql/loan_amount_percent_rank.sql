-- Percent rank of each loan's principal, ascending with NULL last.
SELECT loan_id, loan_amnt, PERCENT_RANK() OVER (ORDER BY loan_amnt ASC NULLS LAST) AS pct FROM loans

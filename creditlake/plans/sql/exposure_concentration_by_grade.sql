-- Single-name concentration per grade: borrowers, exposure, largest borrower and its share,
-- and the Herfindahl index over borrower exposures.
WITH c AS (
  SELECT loan_grade, customer_id, SUM(loan_amnt) AS e
  FROM loans WHERE customer_id IS NOT NULL
  GROUP BY loan_grade, customer_id HAVING SUM(loan_amnt) IS NOT NULL),
g AS (
  SELECT loan_grade, COUNT(*) AS borrowers, SUM(e) AS total, MAX(e) AS top,
         SUM(CAST(e AS DOUBLE) * CAST(e AS DOUBLE)) AS sq,
         CAST(SUM(e) * 100 AS HUGEINT) AS total_c, CAST(MAX(e) * 100 AS HUGEINT) AS top_c
  FROM c GROUP BY loan_grade)
SELECT loan_grade, CAST(borrowers AS BIGINT) AS borrowers, CAST(total AS DECIMAL(22,2)) AS exposure,
       CAST(top AS DECIMAL(22,2)) AS largest_exposure,
       CAST(SIGN(top_c) * SIGN(total_c) * ((2 * ABS(10000 * top_c) + ABS(total_c)) // (2 * NULLIF(ABS(total_c), 0)))
            / 100.0 AS DECIMAL(9,2)) AS largest_share_pct,
       CASE WHEN total <> 0 THEN sq / (CAST(total AS DOUBLE) * CAST(total AS DOUBLE)) END AS herfindahl_index
FROM g

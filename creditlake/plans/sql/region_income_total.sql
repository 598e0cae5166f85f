-- Each region's total income on every borrower row of the region.
SELECT region, customer_id, person_income,
       CAST(SUM(person_income) OVER (PARTITION BY region) AS DECIMAL(22,2)) AS region_total_income
FROM borrowers

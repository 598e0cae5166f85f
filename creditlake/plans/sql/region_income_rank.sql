-- Borrowers ranked by income descending (NULL first) within their region.
SELECT region, customer_id, person_income,
       RANK() OVER (PARTITION BY region ORDER BY person_income DESC NULLS FIRST) AS region_income_rank
FROM borrowers

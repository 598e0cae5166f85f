-- Employees ranked by salary descending with NULL first; ties share a rank and leave a gap.
SELECT employee, salary, RANK() OVER (ORDER BY salary DESC NULLS FIRST) AS rank FROM employees

-- Employees numbered 1..N by salary descending (NULL first), then employee name.
SELECT employee, salary,
       ROW_NUMBER() OVER (ORDER BY salary DESC NULLS FIRST, employee) AS row_num
FROM employees

-- Staged rows occurring more than once, identical in all thirteen columns.
SELECT *, COUNT(*) AS occurrences FROM loan_applications GROUP BY ALL HAVING COUNT(*) >= 2

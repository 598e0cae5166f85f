-- Row counts of the four tables with fixed labels.
SELECT 'STAGING' AS table_name, COUNT(*) AS row_count, 'Raw CSV data' AS description FROM loan_applications
UNION ALL SELECT 'CUSTOMERS', COUNT(*), 'Unique customer records' FROM borrowers
UNION ALL SELECT 'LOANS', COUNT(*), 'All loan records' FROM loans
UNION ALL SELECT 'DEFAULTS', COUNT(*), 'Defaulted loans only' FROM default_events

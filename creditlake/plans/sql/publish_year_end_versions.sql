WITH years AS (
    SELECT DISTINCT year(origination_date) AS y FROM loans WHERE origination_date IS NOT NULL
    UNION SELECT DISTINCT year(recorded_at) FROM default_events WHERE recorded_at IS NOT NULL
),
counted AS (
    SELECT y, 'customers' AS table_name, (SELECT count(*) FROM borrowers) AS row_count, NULL::DECIMAL(22,2) AS total_amount FROM years
    UNION ALL
    SELECT y, 'loans', (SELECT count(*) FROM loans WHERE coalesce(year(origination_date) <= y, true)),
           (SELECT sum(loan_amnt) FROM loans WHERE coalesce(year(origination_date) <= y, true)) FROM years
    UNION ALL
    SELECT y, 'defaults', (SELECT count(*) FROM default_events WHERE year(recorded_at) <= y),
           (SELECT sum(outstanding_balance) FROM default_events WHERE year(recorded_at) <= y) FROM years
)
SELECT CAST(y AS INTEGER) AS version_year, table_name, row_count, total_amount, y = (SELECT max(y) FROM years) AS is_current FROM counted

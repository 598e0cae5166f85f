-- Cumulative default rate by whole calendar months on book per origination year; a loan
-- row defaults at the default date in the latest record of its loan id.
WITH f AS (
  SELECT loan_id, default_date AS t FROM default_events
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC, default_date DESC NULLS LAST) = 1),
p AS (
  SELECT CAST(date_part('year', l.origination_date) AS INTEGER) AS vintage_year,
         CAST(l.origination_date AS TIMESTAMP) AS s, f.t
  FROM loans l JOIN f ON l.loan_id = f.loan_id WHERE l.origination_date IS NOT NULL AND f.t IS NOT NULL),
m AS (
  SELECT vintage_year,
         CAST(CASE WHEN t >= s THEN date_part('year', age(t, s)) * 12 + date_part('month', age(t, s))
                   ELSE -(date_part('year', age(s, t)) * 12 + date_part('month', age(s, t))) END AS INTEGER)
           AS months_on_book,
         COUNT(*) AS new_defaults
  FROM p GROUP BY 1, 2),
c AS (
  SELECT vintage_year, months_on_book, new_defaults,
         CAST(SUM(new_defaults) OVER (PARTITION BY vintage_year ORDER BY months_on_book
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_defaults
  FROM m),
v AS (
  SELECT CAST(date_part('year', origination_date) AS INTEGER) AS vintage_year, COUNT(*) AS vintage_loans
  FROM loans WHERE origination_date IS NOT NULL GROUP BY 1)
SELECT v.vintage_year, coalesce(c.months_on_book, 0) AS months_on_book, coalesce(c.new_defaults, 0) AS new_defaults,
       coalesce(c.cumulative_defaults, 0) AS cumulative_defaults, v.vintage_loans,
       CAST(((20000 * coalesce(c.cumulative_defaults, 0) + v.vintage_loans) // (2 * v.vintage_loans)) / 100.0 AS DECIMAL(7,2))
         AS cumulative_default_rate_pct
FROM v LEFT JOIN c ON c.vintage_year = v.vintage_year

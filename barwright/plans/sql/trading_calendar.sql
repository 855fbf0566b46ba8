-- uses: predictions
WITH days AS (
    SELECT date, count(*) AS row_count, count(DISTINCT ticker) AS tickers
    FROM predictions GROUP BY date
), test_days AS (
    SELECT date, (row_number() OVER (ORDER BY date) - 1)::INT AS test_index,
           row_number() OVER (ORDER BY date DESC) > 5 AS opens
    FROM (SELECT DISTINCT date FROM predictions WHERE split = 'test')
)
SELECT date, (row_number() OVER (ORDER BY date) - 1)::INT AS date_index, row_count, tickers,
       date = min(date) OVER (PARTITION BY year(date)) AS first_of_year,
       test_index, coalesce(opens, false) AS opens_positions
FROM days LEFT JOIN test_days USING (date)

-- uses: daily_rank
WITH ranked AS (
    SELECT r.date, day_rank, ticker, ts, close, r.probability,
           max(day_rank) OVER (PARTITION BY r.date) AS n
    FROM daily_rank r JOIN predictions USING (ticker, ts)
), sides AS (
    SELECT 'top' AS side, * FROM ranked WHERE day_rank <= 3
    UNION ALL
    SELECT 'bottom', * FROM ranked WHERE day_rank >= n - 2
)
SELECT * EXCLUDE (n),
       row_number() OVER (PARTITION BY side ORDER BY date DESC, day_rank DESC) <= 10 AS latest
FROM sides

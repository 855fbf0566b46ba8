-- uses: numbered_bars
WITH RECURSIVE once (ticker, n, x) AS MATERIALIZED (
    SELECT ticker, 30::BIGINT, avg(close) FROM numbered_bars WHERE n <= 30 GROUP BY ticker
    UNION ALL
    SELECT b.ticker, b.n, a.x + (b.close - a.x) * 2 / 31
    FROM once a JOIN numbered_bars b ON b.ticker = a.ticker AND b.n = a.n + 1
), twice (ticker, n, x) AS MATERIALIZED (
    SELECT ticker, 59::BIGINT, avg(x) FROM once WHERE n <= 59 GROUP BY ticker
    UNION ALL
    SELECT b.ticker, b.n, a.x + (b.x - a.x) * 2 / 31
    FROM twice a JOIN once b ON b.ticker = a.ticker AND b.n = a.n + 1
), thrice (ticker, n, x) AS (
    SELECT ticker, 88::BIGINT, avg(x) FROM twice WHERE n <= 88 GROUP BY ticker
    UNION ALL
    SELECT b.ticker, b.n, a.x + (b.x - a.x) * 2 / 31
    FROM thrice a JOIN twice b ON b.ticker = a.ticker AND b.n = a.n + 1
)
SELECT ticker, ts, 100 * (x / lag(x) OVER (PARTITION BY ticker ORDER BY ts) - 1) AS trix
FROM numbered_bars LEFT JOIN thrice USING (ticker, n)

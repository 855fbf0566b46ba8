-- uses: numbered_bars
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT ticker, ts, n, close, greatest(close - previous_close, 0) AS up,
           greatest(previous_close - close, 0) AS down,
           greatest(high, previous_close) - least(low, previous_close) AS tr
    FROM numbered_bars
), walk (ticker, n, gain, loss, atr) AS (
    SELECT ticker, 15::BIGINT, avg(up), avg(down), avg(tr)
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY ticker
    UNION ALL
    SELECT m.ticker, m.n, (13 * gain + up) / 14, (13 * loss + down) / 14, (13 * atr + tr) / 14
    FROM walk JOIN moves m ON m.ticker = walk.ticker AND m.n = walk.n + 1
)
SELECT ticker, ts, close, gain, loss, atr, if(gain + loss = 0, 0, 100 * gain / (gain + loss)) AS rsi
FROM moves LEFT JOIN walk USING (ticker, n)

-- uses: wilder_averages
WITH placed AS (
    SELECT *, row_number() OVER w AS n, max(rsi) OVER (w ROWS 4 PRECEDING) AS hi,
           min(rsi) OVER (w ROWS 4 PRECEDING) AS lo,
           if(hi - lo < 1e-9, 0, 100 * (rsi - lo) / (hi - lo)) AS k
    FROM wilder_averages
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
)
SELECT ticker, ts, if(n >= 21, k, NULL) AS fastk_rsi,
       if(n >= 21, avg(k) OVER (PARTITION BY ticker ORDER BY ts ROWS 2 PRECEDING), NULL)
           AS fastd_rsi
FROM placed

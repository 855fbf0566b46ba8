-- uses: numbered_bars
WITH ranges AS (
    SELECT *, max(high) OVER (w ROWS 4 PRECEDING) AS hi5, min(low) OVER (w ROWS 4 PRECEDING) AS lo5,
           max(high) OVER (w ROWS 13 PRECEDING) AS hi14,
           min(low) OVER (w ROWS 13 PRECEDING) AS lo14,
           if(hi5 = lo5, 0, 100 * (close - lo5) / (hi5 - lo5)) AS k
    FROM numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), averaged AS (
    SELECT *, avg(k) OVER (PARTITION BY ticker ORDER BY ts ROWS 2 PRECEDING) AS d FROM ranges
)
SELECT ticker, ts, if(n >= 7, k, NULL) AS fastk, if(n >= 7, d, NULL) AS fastd,
       if(n >= 9, d, NULL) AS slowk,
       if(n >= 9, avg(d) OVER (PARTITION BY ticker ORDER BY ts ROWS 2 PRECEDING), NULL) AS slowd,
       if(n >= 14, if(hi14 = lo14, 0, -100 * (hi14 - close) / (hi14 - lo14)), NULL) AS willr
FROM averaged

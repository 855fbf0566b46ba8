-- uses: numbered_bars
WITH means AS (
    SELECT *, if(n >= 26, avg(close) OVER (w ROWS 25 PRECEDING), NULL) AS slow,
           avg(close) OVER (w ROWS 11 PRECEDING) - slow AS apo
    FROM numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
)
SELECT ticker, ts, apo, 100 * apo / slow AS ppo, if(n >= 34, apo, NULL) AS macd_ext,
       if(n >= 34, avg(apo) OVER (PARTITION BY ticker ORDER BY ts ROWS 8 PRECEDING), NULL)
           AS macdsignal_ext,
       macd_ext - macdsignal_ext AS macdhist_ext
FROM means

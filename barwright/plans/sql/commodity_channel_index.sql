-- uses: numbered_bars
WITH recent AS (
    SELECT ticker, ts, n,
           list((high + low + close) / 3) OVER (PARTITION BY ticker ORDER BY ts ROWS 13 PRECEDING)
               AS prices,
           list_avg(prices) AS m
    FROM numbered_bars
)
SELECT ticker, ts,
       CASE WHEN n < 14 THEN NULL
            WHEN list_min(prices) = list_max(prices) THEN 0
            ELSE (prices[14] - m) / (0.015 * list_avg([abs(p - m) FOR p IN prices])) END AS cci
FROM recent

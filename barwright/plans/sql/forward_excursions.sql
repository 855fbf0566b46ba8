-- uses: test_predictions
SELECT ticker, ts, close,
       if(count(*) OVER coming = 30, max(high) OVER coming, NULL) AS max_high_30,
       if(count(*) OVER coming = 30, min(low) OVER coming, NULL) AS min_low_30,
       lead(low) OVER (PARTITION BY ticker ORDER BY ts) AS next_low,
       max_high_30 / nullif(close, 0) AS high_ratio, min_low_30 / nullif(close, 0) AS low_ratio,
       next_low / nullif(close, 0) AS next_low_ratio
FROM test_predictions
WINDOW coming AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)

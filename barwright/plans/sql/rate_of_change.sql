-- uses: numbered_bars
SELECT ticker, ts, close - p AS mom, 100 * (close - p) / p AS roc, (close - p) / p AS rocp,
       close / p AS rocr, 100 * close / p AS rocr100
FROM (SELECT *, lag(close, 10) OVER (PARTITION BY ticker ORDER BY ts) AS p FROM numbered_bars)

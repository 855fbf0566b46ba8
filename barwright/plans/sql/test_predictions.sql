-- uses: predictions
SELECT *, lead(close) OVER (PARTITION BY ticker ORDER BY ts) / nullif(close, 0) AS growth_future_1h
FROM predictions
WHERE split = 'test'

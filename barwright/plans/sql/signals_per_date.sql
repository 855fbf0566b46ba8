-- uses: test_signals
SELECT predictor, date, count(*) AS signals, count(DISTINCT ticker) AS tickers, opportunities
FROM test_signals
JOIN (SELECT date, count(*) AS opportunities FROM test_predictions GROUP BY date) USING (date)
GROUP BY ALL

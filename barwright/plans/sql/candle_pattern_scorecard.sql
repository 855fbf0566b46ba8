-- uses: all_candles
SELECT pattern, score, count(*) AS events, count(DISTINCT ticker) AS tickers,
       count(next_close) AS followed, count(*) FILTER (next_close > close) AS rises,
       rises / nullif(followed, 0) AS rise_rate, avg(next_close / close) AS mean_growth
FROM (UNPIVOT all_candles ON COLUMNS('^cdl') INTO NAME pattern VALUE score)
JOIN numbered_bars USING (ticker, ts)
WHERE score <> 0
GROUP BY pattern, score

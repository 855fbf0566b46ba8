-- uses: daily_rank
SELECT date, day_rank AS place, ticker, ts, probability,
       count(*) OVER (PARTITION BY date) AS buy_signals
FROM daily_rank
WHERE signal
QUALIFY place <= 3

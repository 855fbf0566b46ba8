-- uses: numbered_bars
SELECT ticker, ts, open, high, low, close, volume, date,
       year(date)::INT AS year, month(date)::INT AS month, (isodow(date) - 1)::INT AS weekday,
       close / previous_close AS growth_1h,
       close / lag(close, 4) OVER w AS growth_4h,
       close / lag(close, 7) OVER w AS growth_7h,
       close / lag(close, 10) OVER w AS growth_10h,
       close / lag(close, 15) OVER w AS growth_15h,
       next_close / close AS growth_future_1h,
       if(n >= 10, sum(close) OVER (w ROWS 9 PRECEDING) / 10, NULL) AS sma10,
       if(n >= 20, sum(close) OVER (w ROWS 19 PRECEDING) / 20, NULL) AS sma20,
       if(sma10 > sma20, 1, 0) AS growing_moving_average,
       (high - low) / close AS high_minus_low_relative,
       if(n >= 31, stddev_samp(close / previous_close) OVER (w ROWS 29 PRECEDING) * sqrt(6048),
          NULL) AS volatility,
       if(next_close > close, 1, 0) AS is_positive_growth_1h_future
FROM numbered_bars
WINDOW w AS (PARTITION BY ticker ORDER BY ts)

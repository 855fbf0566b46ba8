-- uses: build_bar_features
WITH closing AS (
    SELECT * FROM build_bar_features QUALIFY ts = max(ts) OVER (PARTITION BY ticker, date)
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY growth_4h DESC, ticker)::INT AS place,
       ticker, ts, close, growth_4h, growth_future_1h
FROM closing
WHERE growth_4h IS NOT NULL
QUALIFY place <= 3

-- uses: build_bar_features
SELECT ticker, ts, close, growth_1h, growth_4h, sma10, sma20, growth_future_1h,
       growing_moving_average, is_positive_growth_1h_future
FROM build_bar_features

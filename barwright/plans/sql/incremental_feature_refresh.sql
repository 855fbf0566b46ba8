-- uses: upsert_bar_downloads as bars, build_bar_features, wilder_averages, volume_lines
SELECT ticker, ts, f.close, growth_1h, growth_future_1h, sma20, volatility,
       is_positive_growth_1h_future, rsi, atr, obv
FROM build_bar_features f
JOIN wilder_averages USING (ticker, ts)
JOIN volume_lines USING (ticker, ts)

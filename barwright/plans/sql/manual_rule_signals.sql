-- uses: temporal_split, build_bar_features, bars_with_market_context
SELECT ticker, ts, f.date, split, f.close, growth_future_1h, is_positive_growth_1h_future AS label,
       if(f.close > sma10 AND sma10 > sma20, 1, 0) AS pred_bullish,
       if(growth_1h < 1 AND growth_4h < 1, 1, 0) AS pred_momentum_down,
       if(trade_balance_us_mom < 0, 1, 0) AS pred_trade_balance
FROM build_bar_features f
JOIN temporal_split USING (ticker, ts)
JOIN bars_with_market_context USING (ticker, ts)

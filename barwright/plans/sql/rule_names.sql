SELECT unnest(['pred_bullish', 'pred_momentum_down', 'pred_trade_balance']) AS predictor

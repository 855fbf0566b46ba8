-- uses: predictor_runs as configs, predictor_picks as strategy_picks, strategy_summary
SELECT score_column, stored_id AS config_id, bids, fills, stops, stop_pnl, targets, target_pnl,
       final_capital, cagr
FROM strategy_summary JOIN configs USING (config_id)

-- uses: strategy_picks, forward_excursions
SELECT config_id, ticker, ts, growth_future_1h,
       if(next_low_ratio <= lower_entry, 1, 0) AS filled,
       if(low_ratio <= stop_loss, 1, 0) AS stopped,
       if(high_ratio >= take_profit, 1, 0) AS target_hit,
       CASE WHEN filled = 0 THEN 1
            WHEN stopped = 1 THEN stop_loss + 1 - lower_entry
            WHEN target_hit = 1 THEN take_profit + 1 - lower_entry
            WHEN growth_future_1h IS NULL THEN 1
            ELSE growth_future_1h + 1 - lower_entry END AS gross_factor,
       if(filled = 1, -fees, 0) AS fee_factor,
       gross_factor + fee_factor AS net_factor
FROM strategy_picks
JOIN configs USING (config_id)
JOIN test_predictions USING (ticker, ts)
JOIN forward_excursions USING (ticker, ts)

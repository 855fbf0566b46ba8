-- uses: capital_curve
SELECT config_id, ticker, ts, date, share * capital AS investment, filled, stopped, target_hit,
       investment * gross_factor AS gross_return, investment * fee_factor AS fees,
       investment * net_factor AS net_return
FROM opened_bids JOIN capital_curve USING (config_id, date)

-- uses: opened_bids
SELECT config_id, filled, stopped, target_hit, count(*) AS bids,
       avg(growth_future_1h) AS mean_growth, avg(net_factor) AS mean_return,
       stddev_samp(net_factor) AS std_return, min(net_factor) AS min_return,
       quantile_cont(net_factor, 0.25) AS q25_return, median(net_factor) AS median_return,
       quantile_cont(net_factor, 0.75) AS q75_return, max(net_factor) AS max_return
FROM opened_bids
GROUP BY ALL

-- uses: trade_ledger
WITH traded AS (
    SELECT config_id, count(ts) AS bids, bids / nullif(count(DISTINCT date), 0) AS bids_per_date,
           count(*) FILTER (filled = 1) AS fills, fills / nullif(bids, 0) AS fill_rate,
           count(*) FILTER (filled = 1 AND stopped = 1) AS stops,
           coalesce(sum(net_return - investment) FILTER (filled = 1 AND stopped = 1), 0)
               AS stop_pnl,
           count(*) FILTER (filled = 1 AND target_hit = 1) AS targets,
           coalesce(sum(net_return - investment) FILTER (filled = 1 AND target_hit = 1), 0)
               AS target_pnl
    FROM configs LEFT JOIN trade_ledger USING (config_id)
    GROUP BY config_id
), ending AS (
    SELECT config_id, list_sum(list(capital ORDER BY date DESC)[1:5]) AS last_five
    FROM capital_curve GROUP BY config_id HAVING count(*) >= 5
)
SELECT traded.*, coalesce(last_five, initial_capital) AS final_capital,
       if(final_capital / nullif(initial_capital, 0) >= 0,
          pow(final_capital / initial_capital, 0.25), NULL) AS cagr
FROM traded JOIN configs USING (config_id) LEFT JOIN ending USING (config_id)

-- uses: fixed_stake_trades, stored_predictors as names
WITH totals AS (
    SELECT predictor, count(ts) AS trades, coalesce(sum(gross), 0) AS gross,
           coalesce(sum(fees), 0) AS fees, coalesce(sum(net), 0) AS net
    FROM names LEFT JOIN fixed_stake_trades USING (predictor)
    GROUP BY predictor
), pace AS (
    SELECT predictor, avg(n) AS mean_per_date, quantile_cont(n, 0.75) AS q75_per_date
    FROM (SELECT predictor, date, count(*) AS n FROM fixed_stake_trades GROUP BY ALL)
    GROUP BY predictor
)
SELECT totals.*, if(gross > 0, -fees / gross, NULL) AS fee_share,
       net / nullif(trades, 0) AS net_per_trade, mean_per_date, q75_per_date,
       3000 * q75_per_date AS capital, (capital + net) / capital AS capital_growth,
       if(capital_growth >= 0, pow(capital_growth, 0.25), NULL) AS cagr
FROM totals LEFT JOIN pace USING (predictor)

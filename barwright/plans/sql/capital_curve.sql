-- uses: opened_bids
WITH RECURSIVE days AS MATERIALIZED (
    SELECT config_id, initial_capital, date, test_index AS date_index, count(ts) AS bids,
           sum(share * net_factor) AS factor
    FROM (FROM configs, trading_calendar WHERE test_index IS NOT NULL)
    LEFT JOIN opened_bids USING (config_id, date)
    GROUP BY ALL
), walk AS (
    SELECT *, initial_capital / 5 AS capital FROM days WHERE date_index < 5
    UNION ALL
    SELECT days.*, if(walk.bids > 0, walk.capital * walk.factor, walk.capital)
    FROM walk JOIN days ON days.config_id = walk.config_id AND days.date_index = walk.date_index + 5
)
SELECT config_id, date, date_index, capital, bids, if(bids > 0, capital, 0) AS staked,
       if(bids > 0, capital * factor, 0) AS proceeds,
       if(date_index >= 4, sum(capital) OVER (w ROWS 4 PRECEDING), NULL) AS rolling_5,
       if(date_index >= 29, sum(capital) OVER (w ROWS 29 PRECEDING), NULL) AS rolling_30
FROM walk
WINDOW w AS (PARTITION BY config_id ORDER BY date)

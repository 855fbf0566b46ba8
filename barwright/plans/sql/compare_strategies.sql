-- uses: rival_configs as configs, capital_curve
WITH curves AS (
    SELECT *,
           list_sum(list(capital ORDER BY date DESC) OVER (PARTITION BY config_id)[1:30]) AS ending
    FROM capital_curve
)
SELECT date, four.capital AS capital_four, one.capital AS capital_one,
       four.rolling_30 AS rolling_four, one.rolling_30 AS rolling_one,
       four.ending AS end_four, one.ending AS end_one
FROM curves four JOIN curves one USING (date)
WHERE four.config_id = 'four' AND one.config_id = 'one'

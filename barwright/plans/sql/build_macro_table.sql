WITH observed AS (
    SELECT series_id, obs_date, if(isfinite(value), value, NULL) AS x
    FROM macro_series
    WHERE obs_date >= DATE '2023-08-27'
    QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY obs_id DESC) = 1
), changes AS (
    SELECT *, x / nullif(lag(x, 1) OVER w, 0) - 1 AS c1, x / nullif(lag(x, 4) OVER w, 0) - 1 AS c4,
           x / nullif(lag(x, 12) OVER w, 0) - 1 AS c12
    FROM observed
    WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
), days AS (
    SELECT obs_date AS date, date_trunc('quarter', obs_date)::DATE AS quarter_start,
           date_trunc('month', obs_date)::DATE AS month_start, x
    FROM observed
    WHERE series_id = 'DGS1'
)
SELECT date, quarter_start, month_start,
       gdp.c4 AS gdppot_us_yoy, gdp.c1 AS gdppot_us_qoq,
       last_value(cpi.c12 IGNORE NULLS) OVER so_far AS cpi_core_yoy,
       last_value(cpi.c1 IGNORE NULLS) OVER so_far AS cpi_core_mom,
       trade.c12 AS trade_balance_us_yoy, trade.c1 AS trade_balance_us_mom,
       last_value(fed.x IGNORE NULLS) OVER so_far AS fedfunds,
       last_value(days.x IGNORE NULLS) OVER so_far AS dgs1,
       last_value(five.x IGNORE NULLS) OVER so_far AS dgs5,
       last_value(ten.x IGNORE NULLS) OVER so_far AS dgs10
FROM days
LEFT JOIN changes gdp ON gdp.series_id = 'GDPPOT' AND gdp.obs_date = quarter_start
LEFT JOIN changes cpi ON cpi.series_id = 'CPILFESL' AND cpi.obs_date = month_start
LEFT JOIN changes trade ON trade.series_id = 'BOPGSTB' AND trade.obs_date = month_start
LEFT JOIN changes fed ON fed.series_id = 'FEDFUNDS' AND fed.obs_date = month_start
LEFT JOIN changes five ON five.series_id = 'DGS5' AND five.obs_date = date
LEFT JOIN changes ten ON ten.series_id = 'DGS10' AND ten.obs_date = date
WINDOW so_far AS (ORDER BY date)

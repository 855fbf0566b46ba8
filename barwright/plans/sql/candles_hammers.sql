-- uses: candle_runs
SELECT ticker, ts,
    if(upright AND z.bot <= y.l + y.near, 100, 0) AS cdlhammer,
    if(upright AND z.bot >= y.h - y.near, -100, 0) AS cdlhangingman,
    if(inverted AND z.top < y.bot, 100, 0) AS cdlinvertedhammer,
    if(inverted AND z.bot > y.top, -100, 0) AS cdlshootingstar
FROM (
    SELECT *, z.short AND z.ls > z.body AND z.us < z.tiny AS upright,
           z.short AND z.us > z.body AND z.ls < z.tiny AS inverted
    FROM candle_runs
)

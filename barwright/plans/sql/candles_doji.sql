-- uses: candle_runs
SELECT ticker, ts,
    if(z.doji, 100, 0) AS cdldoji,
    if(z.doji AND z.us < z.tiny AND z.ls > z.tiny, 100, 0) AS cdldragonflydoji,
    if(z.doji AND z.ls < z.tiny AND z.us > z.tiny, 100, 0) AS cdlgravestonedoji,
    if(z.doji AND (z.us > z.body OR z.ls > z.body), 100, 0) AS cdllongleggeddoji,
    if(z.doji AND z.us > z.body AND z.ls > z.body AND z.bot <= (z.h + z.l) / 2 + z.near
       AND z.top >= (z.h + z.l) / 2 - z.near, 100, 0) AS cdlrickshawman,
    if(z.doji AND z.us < z.tiny AND z.ls > 2 * z.body, 100, 0) AS cdltakuru
FROM candle_runs

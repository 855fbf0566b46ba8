-- uses: candle_runs
SELECT ticker, ts,
    if(y.long AND z.long AND y.bald AND z.bald
       AND ((y.black AND z.white AND z.l > y.h) OR (y.white AND z.black AND z.h < y.l)),
       z.colour, 0) AS cdlkicking,
    if(cdlkicking = 0, 0, if(y.body >= z.body, y.colour, z.colour)) AS cdlkickingbylength,
    if(y.long AND z.doji AND if(y.white, z.bot > y.top, z.top < y.bot), -y.colour, 0)
        AS cdldojistar,
    if(x.body <= x.tiny AND y.body <= x.tiny AND z.body <= x.tiny,
       CASE WHEN y.top < x.bot AND z.bot > y.bot THEN 100
            WHEN y.bot > x.top AND z.top < y.top THEN -100 ELSE 0 END, 0) AS cdltristar
FROM candle_runs

-- uses: candle_runs
SELECT ticker, ts,
    if(dusk AND y.short AND y.bot > x.c, -100, 0) AS cdleveningstar,
    if(dawn AND y.short AND y.top < x.c, 100, 0) AS cdlmorningstar,
    if(dusk AND y.doji AND y.bot > x.c, -100, 0) AS cdleveningdojistar,
    if(dawn AND y.doji AND y.top < x.c, 100, 0) AS cdlmorningdojistar,
    CASE WHEN dusk AND y.doji AND y.l > greatest(x.h, z.h) THEN -100
         WHEN dawn AND y.doji AND y.h < least(x.l, z.l) THEN 100 ELSE 0 END AS cdlabandonedbaby
FROM (
    SELECT *, x.long AND x.white AND z.black AND NOT z.short AND z.c < x.c AS dusk,
           x.long AND x.black AND z.white AND NOT z.short AND z.c > x.c AS dawn
    FROM candle_runs
)

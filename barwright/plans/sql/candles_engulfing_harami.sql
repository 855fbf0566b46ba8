-- uses: candle_runs
SELECT ticker, ts,
    if(y.white <> z.white AND y.bot > z.bot AND y.top < z.top, z.colour, 0) AS cdlengulfing,
    if(x.white <> y.white AND x.bot > y.bot AND x.top < y.top
       AND if(y.white, z.c > y.c, z.c < y.c), y.colour, 0) AS cdl3outside,
    if(y.long AND z.short AND z.bot > y.bot AND z.top < y.top, -y.colour, 0) AS cdlharami,
    if(y.long AND z.doji AND z.bot > y.bot AND z.top < y.top, -y.colour, 0) AS cdlharamicross,
    if(cdlharami <> 0 AND y.black AND z.black, 100, 0) AS cdlhomingpigeon,
    if(x.long AND y.short AND y.bot > x.bot AND y.top < x.top
       AND if(x.white, z.black AND z.c < x.o, z.white AND z.c > x.o), -x.colour, 0) AS cdl3inside
FROM candle_runs

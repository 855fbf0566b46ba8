-- uses: candle_runs
SELECT ticker, ts,
    if(y.long AND z.long AND y.white <> z.white AND abs(z.c - y.c) <= y.eq, z.colour, 0)
        AS cdlcounterattack,
    if(y.black AND z.black AND abs(z.c - y.c) <= y.eq, 100, 0) AS cdlmatchinglow,
    if(y.white <> z.white AND abs(z.o - y.o) <= y.eq AND z.long
       AND if(z.white, z.o - z.l, z.h - z.o) < z.tiny, z.colour, 0) AS cdlseparatinglines,
    if(x.black AND y.white AND z.black AND y.l > x.c AND abs(z.c - x.c) <= x.eq, 100, 0)
        AS cdlsticksandwich
FROM candle_runs

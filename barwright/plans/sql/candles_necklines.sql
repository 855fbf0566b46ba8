-- uses: candle_runs
SELECT ticker, ts,
    if(dip AND abs(z.c - y.l) <= y.eq, -100, 0) AS cdlonneck,
    if(dip AND z.c BETWEEN y.c AND y.c + y.eq, -100, 0) AS cdlinneck,
    if(dip AND y.c + y.eq < z.c AND z.c <= y.c + y.body / 2, -100, 0) AS cdlthrusting,
    if(dip AND z.long AND y.c + y.body / 2 < z.c AND z.c < y.o, 100, 0) AS cdlpiercing,
    if(y.long AND y.white AND z.black AND z.o > y.h AND y.o < z.c AND z.c < y.c, -100, 0)
        AS cdldarkcloudcover
FROM (SELECT *, y.long AND y.black AND z.white AND z.o < y.l AS dip FROM candle_runs)

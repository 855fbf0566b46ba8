-- uses: candle_runs
SELECT ticker, ts,
    if(x.black AND y.black AND z.black AND x.long AND x.ls > x.body AND y.body < x.body
       AND x.c < y.o AND y.o <= x.h AND x.l <= y.l AND y.l < x.c AND y.ls > y.tiny
       AND z.short AND z.bald AND z.l > y.l AND z.h < y.h, 100, 0) AS cdl3starsinsouth,
    if(w.black AND x.black AND y.black AND z.black AND w.bald AND x.bald AND y.o < x.c
       AND x.c < y.h AND y.us > y.tiny AND z.h > y.h AND z.l < y.l, 100, 0) AS cdlconcealbabyswall,
    if(v.black AND w.black AND x.black AND y.black AND v.o > w.o AND w.o > x.o AND v.c > w.c
       AND w.c > x.c AND y.us > y.tiny AND z.white AND z.o > y.o AND z.c > y.h, 100, 0)
        AS cdlladderbottom,
    if(x.long AND x.black AND y.black AND y.c > x.c AND y.o <= x.o AND y.l < x.l
       AND z.short AND z.white AND z.o > y.l, 100, 0) AS cdlunique3river
FROM candle_runs

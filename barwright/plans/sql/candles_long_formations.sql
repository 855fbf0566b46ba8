-- uses: candle_runs
SELECT ticker, ts,
    if(w.white = x.white AND x.white = y.white AND z.white <> y.white
       AND x.o BETWEEN w.bot - w.near AND w.top + w.near
       AND y.o BETWEEN x.bot - x.near AND x.top + x.near
       AND if(y.white, w.c < x.c AND x.c < y.c AND z.o > y.c AND z.c < w.o,
                       w.c > x.c AND x.c > y.c AND z.o < y.c AND z.c > w.o), y.colour, 0)
        AS cdl3linestrike,
    if(v.long AND w.white = v.white AND y.white = v.white AND z.white <> v.white
       AND if(z.white,
              w.o < v.c AND w.h > x.h AND x.h > y.h AND w.l > x.l AND x.l > y.l
                  AND w.o < z.c AND z.c < v.c,
              w.o > v.c AND w.h < x.h AND x.h < y.h AND w.l < x.l AND x.l < y.l
                  AND w.o > z.c AND z.c > v.c), z.colour, 0) AS cdlbreakaway,
    if(v.long AND w.short AND x.short AND y.short AND z.long AND z.white = v.white
       AND w.white <> v.white AND x.white <> v.white AND y.white <> v.white
       AND greatest(w.bot, x.bot, y.bot) < v.h AND least(w.top, x.top, y.top) > v.l
       AND if(v.white, w.c > x.c AND x.c > y.c AND z.o > y.c AND z.c > v.c,
                       w.c < x.c AND x.c < y.c AND z.o < y.c AND z.c < v.c), v.colour, 0)
        AS cdlrisefall3methods,
    0 AS cdlmathold
FROM candle_runs

-- uses: candle_runs
SELECT ticker, ts,
    if(y.white AND z.white AND abs(z.body - y.body) <= y.near AND abs(z.o - y.o) <= y.eq,
       CASE WHEN y.o > x.top AND z.o > x.top THEN 100
            WHEN y.c < x.bot AND z.c < x.bot THEN -100 ELSE 0 END, 0) AS cdlgapsidesidewhite,
    if(abs(z.body - y.body) < y.near AND y.white <> z.white
       AND if(y.white, x.top < z.c AND z.c < y.o AND y.o < z.o AND z.o < y.c,
                       x.bot > z.c AND z.c > y.o AND y.o > z.o AND z.o > y.c), y.colour, 0)
        AS cdltasukigap,
    if(x.white = y.white AND y.white <> z.white
       AND if(y.white, x.o < z.c AND z.c < x.c AND x.c < y.o AND y.o < z.o AND z.o < y.c,
                       x.o > z.c AND z.c > x.c AND x.c > y.o AND y.o > z.o AND z.o > y.c),
       y.colour, 0) AS cdlxsidegap3methods
FROM candle_runs

-- uses: candle_runs
SELECT ticker, ts,
    if(x.long AND x.white AND y.black AND z.black AND x.c < y.c AND y.c < z.o AND z.o < y.o
       AND x.o < z.c AND z.c < x.c, -100, 0) AS cdl2crows,
    if(x.long AND x.white AND y.short AND y.black AND z.black AND z.o > y.o
       AND x.c < z.c AND z.c < y.c, -100, 0) AS cdlupsidegap2crows,
    if(three AND w.white AND w.h > x.c AND x.c < y.o AND y.o < x.o AND y.c < z.o AND z.o < y.o,
       -100, 0) AS cdl3blackrows,
    if(three AND abs(y.o - x.c) <= x.eq AND abs(z.o - y.c) <= y.eq, -100, 0) AS cdlidentical3crows
FROM (
    SELECT *, x.black AND y.black AND z.black AND x.c > y.c AND y.c > z.c
              AND x.c - x.l < x.tiny AND y.c - y.l < y.tiny AND z.c - z.l < z.tiny AS three
    FROM candle_runs
)

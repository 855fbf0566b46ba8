-- uses: numbered_bars
SELECT ticker, ts, (open + high + low + close) / 4 AS avgprice, (high + low) / 2 AS medprice,
       (high + low + close) / 3 AS typprice, (high + low + 2 * close) / 4 AS wclprice,
       if(high > low, (close - open) / (high - low), 0) AS bop
FROM numbered_bars

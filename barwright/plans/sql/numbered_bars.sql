-- uses: ingest_bars as bars
SELECT ticker, ts, open, high, low, close, volume,
       make_timestamp(epoch_us(ts))::DATE AS date,
       row_number() OVER w AS n,
       lag(close) OVER w AS previous_close,
       lead(close) OVER w AS next_close
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY ts)

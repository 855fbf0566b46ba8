WITH ticks AS (
    SELECT DISTINCT tick_id, ticker, ts AS traded_at, price, lots
    FROM fx_ticks
    WHERE ticker IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT ticker, to_timestamp(floor(epoch(traded_at) / 3600) * 3600) AS ts,
       first(price ORDER BY traded_at, tick_id) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY traded_at, tick_id) AS close,
       sum(coalesce(lots, 0))::DOUBLE AS volume,
       count(*) AS ticks
FROM ticks
GROUP BY ALL

-- uses: valid_deliveries
SELECT ticker, ts, bar_id, open, high, low, close, volume,
       count(DISTINCT bar_id) OVER (PARTITION BY ticker, ts) AS versions
FROM valid_deliveries
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY bar_id DESC) = 1

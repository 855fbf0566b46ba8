-- uses: predictions
WITH confirmed AS (
    SELECT * FROM predictions
    QUALIFY probability >= 0.56 AND close > 0
        AND lead(close) OVER (PARTITION BY ticker ORDER BY ts) > close
)
SELECT ticker, ts, strftime(date, '%Y-%m-%d') AS date_label, probability,
       row_number() OVER (PARTITION BY date ORDER BY probability DESC, ticker, ts)::INT AS place
FROM confirmed

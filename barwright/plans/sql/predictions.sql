SELECT * REPLACE (if(isfinite(high), high, NULL) AS high, if(isfinite(low), low, NULL) AS low,
                  if(isfinite(close), close, NULL) AS close,
                  if(isfinite(probability), probability, NULL) AS probability),
       make_timestamp(epoch_us(ts))::DATE AS date
FROM scored_bars
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY score_id DESC) = 1

-- uses: predictions
SELECT ticker, ts, date, probability, coalesce(probability >= 0.56, false) AS signal,
       if(probability IS NULL, NULL, row_number() OVER (
           PARTITION BY date ORDER BY probability DESC NULLS LAST, ticker, ts))::INT AS day_rank
FROM predictions

-- uses: predictions
SELECT coalesce(split, 'unknown') AS split, count(*) AS row_count, count(close) AS closes,
       count(DISTINCT date) AS dates, count(DISTINCT ticker) AS tickers,
       min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (probability >= 0.56) AS buys, count(*) FILTER (probability < 0.56) AS sells,
       count(*) FILTER (probability IS NULL) AS unscored
FROM predictions
GROUP BY 1

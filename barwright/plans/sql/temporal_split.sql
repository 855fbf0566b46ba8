-- uses: numbered_bars
WITH dated AS (
    SELECT ticker, ts, date, (date - min(date) OVER ())::INT AS day_offset,
           max(date) OVER () - min(date) OVER () AS days
    FROM numbered_bars
    WHERE date >= DATE '2023-08-27'
)
SELECT ticker, ts, date, day_offset,
       CASE WHEN 100 * day_offset <= 70 * days THEN 'train'
            WHEN 100 * day_offset <= 85 * days THEN 'validation'
            ELSE 'test' END AS split
FROM dated

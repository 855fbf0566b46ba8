-- uses: predictions
WITH spans AS (
    SELECT date, min(probability) AS a, max(probability) AS b,
           if(a = b, a - 0.5, a) AS lo, if(a = b, b + 0.5, b) AS hi
    FROM predictions WHERE probability IS NOT NULL GROUP BY date
)
SELECT date, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 10 AS lower_edge,
       lo + bin * (hi - lo) / 10 AS upper_edge,
       count(*) FILTER (least(1 + floor((10 * (probability - lo)) / (hi - lo)), 10) = bin)
           AS row_count
FROM spans JOIN predictions USING (date), range(1, 11) AS bins (bin)
WHERE probability IS NOT NULL
GROUP BY ALL

-- uses: excursion_values
WITH spans AS (
    SELECT ratio, min(x) AS a, max(x) AS b, if(a = b, a - 0.5, a) AS lo, if(a = b, b + 0.5, b) AS hi
    FROM excursion_values GROUP BY ratio
)
SELECT ratio, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 20 AS lower_edge,
       lo + bin * (hi - lo) / 20 AS upper_edge,
       count(*) FILTER (least(1 + floor((20 * (x - lo)) / (hi - lo)), 20) = bin) AS row_count
FROM spans JOIN excursion_values USING (ratio), range(1, 21) AS bins (bin)
GROUP BY ALL

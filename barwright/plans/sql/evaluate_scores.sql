-- uses: predictions
WITH labelled AS (
    SELECT coalesce(split, 'unknown') AS split, COLUMNS('^pred_')::DOUBLE,
           probability AS pred_threshold, lead(close) OVER w > close AS rose
    FROM predictions
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
    QUALIFY close > 0 AND lead(close) OVER w > 0
), ranked AS (
    SELECT *, if(predictor = 'pred_threshold', score >= 0.58, score = 1) AS signal,
           rank() OVER (PARTITION BY predictor, split ORDER BY score)
               + (count(*) OVER (PARTITION BY predictor, split, score) - 1) / 2 AS mean_rank
    FROM (UNPIVOT labelled ON COLUMNS('^pred_') INTO NAME predictor VALUE score)
)
SELECT predictor, split, count(*) AS row_count, count(*) FILTER (rose) AS positives,
       count(*) FILTER (signal) AS signals, count(*) FILTER (signal AND rose) AS true_signals,
       avg((signal = rose)::INT) AS accuracy, true_signals / nullif(signals, 0) AS signal_precision,
       (sum(mean_rank) FILTER (rose) - positives * (positives + 1) / 2)
           / nullif(positives * (row_count - positives), 0) AS auc
FROM ranked
GROUP BY predictor, split

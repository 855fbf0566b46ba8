-- uses: test_predictions, predictor_runs as configs
WITH ranked AS (
    SELECT ticker, ts, date, COLUMNS('^(pred_|probability$)')::DOUBLE,
           if(probability IS NULL, NULL, row_number() OVER (
               PARTITION BY date ORDER BY probability DESC NULLS LAST, ticker, ts)) AS place
    FROM test_predictions
)
SELECT config_id, ticker, ts, date, score - threshold + 0.01 AS weight,
       weight / sum(weight) OVER (PARTITION BY config_id, date) AS share
FROM (UNPIVOT ranked ON COLUMNS('^(pred_|probability$)') INTO NAME score_column VALUE score)
JOIN configs USING (score_column)
WHERE score >= threshold AND (top_k IS NULL OR place <= top_k)

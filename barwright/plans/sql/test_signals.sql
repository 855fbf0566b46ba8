-- uses: test_predictions
SELECT * EXCLUDE (fires)
FROM (
    UNPIVOT (SELECT *, (probability >= 0.58)::INT AS pred_threshold FROM test_predictions)
    ON COLUMNS('^pred_') INTO NAME predictor VALUE fires
)
WHERE fires = 1

-- uses: candles_doji, candles_single_body, candles_hammers, candles_engulfing_harami
-- uses: candles_necklines, candles_matching_prices, candles_kicks_and_doji_stars, candles_stars
-- uses: candles_crows, candles_soldiers, candles_gaps, candles_bottoms, candles_long_formations
-- uses: candles_hikkake
SELECT *
FROM candles_doji
NATURAL JOIN candles_single_body NATURAL JOIN candles_hammers
NATURAL JOIN candles_engulfing_harami NATURAL JOIN candles_necklines
NATURAL JOIN candles_matching_prices NATURAL JOIN candles_kicks_and_doji_stars
NATURAL JOIN candles_stars NATURAL JOIN candles_crows NATURAL JOIN candles_soldiers
NATURAL JOIN candles_gaps NATURAL JOIN candles_bottoms NATURAL JOIN candles_long_formations
NATURAL JOIN candles_hikkake

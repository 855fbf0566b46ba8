SELECT * REPLACE (volume::DOUBLE AS volume)
FROM fx_bars
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND open > 0 AND high > 0 AND low > 0 AND close > 0

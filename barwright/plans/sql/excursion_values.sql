-- uses: forward_excursions
SELECT ratio, x
FROM (UNPIVOT forward_excursions ON high_ratio, low_ratio, next_low_ratio INTO NAME ratio VALUE x)

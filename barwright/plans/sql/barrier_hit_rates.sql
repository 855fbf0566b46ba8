-- uses: forward_excursions
SELECT count(*) AS row_count, count(*) FILTER (high_ratio >= 1.02) AS target_hits,
       count(*) FILTER (low_ratio <= 1) AS stop_hits,
       target_hits / nullif(row_count, 0) AS target_rate,
       stop_hits / nullif(row_count, 0) AS stop_rate
FROM forward_excursions

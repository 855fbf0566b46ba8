-- uses: valid_deliveries
SELECT *
FROM (SELECT DISTINCT * FROM valid_deliveries)
QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY ticker ORDER BY fetched_at, bar_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)

WITH runs AS (
    SELECT varied, unnest(settings)::DOUBLE AS setting
    FROM (VALUES
        ('lower_entry', [0.994, 0.995, 0.996, 0.997, 0.998, 0.999]),
        ('take_profit', [1.02, 1.03, 1.035, 1.04, 1.045, 1.05, 1.055, 1.06, 1.25]),
        ('stop_loss', [0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.9, 1]),
        ('threshold', [0.51, 0.52, 0.53, 0.54, 0.55, 0.56, 0.57, 0.58]),
        ('top_k', [1, 2, 3, 4, 5, 6, 7, 8, 9, 10])
    ) AS grid (varied, settings)
)
SELECT varied, setting, row_number() OVER (ORDER BY varied, setting) AS config_id,
       100::DOUBLE AS initial_capital, 0.002::DOUBLE AS fees,
       if(varied = 'threshold', setting, 0.58) AS threshold,
       if(varied = 'top_k', setting, 5) AS top_k,
       if(varied = 'stop_loss', setting, 1) AS stop_loss,
       if(varied = 'take_profit', setting, 1.02) AS take_profit,
       if(varied = 'lower_entry', setting, 0.995) AS lower_entry
FROM runs

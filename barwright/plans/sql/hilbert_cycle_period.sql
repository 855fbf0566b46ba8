-- uses: cycle_tracking
SELECT b.ticker, ts, m AS ht_dcperiod, inphase AS ht_phasor_inphase,
       quadrature AS ht_phasor_quadrature
FROM numbered_bars b
LEFT JOIN (FROM cycle_tracking WHERE first_bar = 13 AND n >= 33) USING (ticker, n)

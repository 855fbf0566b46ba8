-- uses: cycle_phase
SELECT ticker, ts, if(n >= 64, phase, NULL) AS ht_dcphase, if(n >= 64, sine, NULL) AS ht_sine_sine,
       if(n >= 64, lead_sine, NULL) AS ht_sine_leadsine
FROM cycle_phase

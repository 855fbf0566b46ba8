-- uses: downloaded_bars
SELECT * FROM downloaded_bars

-- uses: parse_bar_downloads
SELECT ticker, ts, download_id, open, high, low, close, volume
FROM parse_bar_downloads
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY download_id DESC, line_no DESC) = 1

-- uses: numbered_bars, build_macro_table as macro, build_index_returns as indexes
SELECT b.ticker, b.ts, b.date, b.close,
       macro.date IS NOT NULL AS has_macro, indexes.ts IS NOT NULL AS has_indexes,
       macro.* EXCLUDE (date, quarter_start, month_start), indexes.* EXCLUDE (ts)
FROM numbered_bars b
LEFT JOIN macro ON macro.date = b.date
LEFT JOIN indexes ON indexes.ts = b.ts

-- Archive rows of the last capture run of each snapshot date.
SELECT snapshot_date, run_ts, YahooSymbolClean, current_price, market_cap
FROM snapshot_archive a
WHERE run_ts = (SELECT max(run_ts) FROM snapshot_archive b WHERE b.snapshot_date = a.snapshot_date)

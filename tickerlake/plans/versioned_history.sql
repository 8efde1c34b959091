-- Version k holds, for every snapshot date, the rows of its latest run among the first k runs.
WITH runs AS (SELECT run_ts, CAST(row_number() OVER (ORDER BY run_ts) AS INTEGER) AS version FROM (SELECT DISTINCT run_ts FROM snapshot_archive)),
held AS (
  SELECT v.version, v.run_ts, a.snapshot_date, a.YahooSymbolClean,
         a.run_ts = max(a.run_ts) OVER (PARTITION BY v.version, a.snapshot_date) AS latest
  FROM runs v JOIN snapshot_archive a ON a.run_ts <= v.run_ts)
SELECT version, run_ts, count(DISTINCT snapshot_date) AS snapshot_dates, count(*) AS rows, count(DISTINCT YahooSymbolClean) AS tickers,
       version = (SELECT max(version) FROM runs) AS is_current
FROM held WHERE latest GROUP BY version, run_ts

-- Distinct trade dates that are the last Monday-to-Friday day of their month.
WITH d AS (SELECT DISTINCT CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed),
e AS (SELECT trade_date, last_day(trade_date) AS month_end FROM d)
SELECT trade_date FROM e
WHERE trade_date = month_end - CAST(greatest(isodow(month_end) - 5, 0) AS INTEGER)

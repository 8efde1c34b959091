-- Missing exchange days between each ticker's first and last bar, and the longest run of them.
WITH dated AS (SELECT symbol, exchange_tz, CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed),
zone AS (SELECT symbol, min(exchange_tz) AS exchange_tz FROM dated GROUP BY symbol),
bar_days AS (SELECT DISTINCT d.symbol, z.exchange_tz, d.trade_date FROM dated d JOIN zone z USING (symbol)),
days AS (SELECT exchange_tz, trade_date, row_number() OVER (PARTITION BY exchange_tz ORDER BY trade_date) AS day_no
         FROM (SELECT DISTINCT exchange_tz, trade_date FROM bar_days)),
seq AS (SELECT b.symbol, b.exchange_tz, b.trade_date,
               d.day_no - lag(d.day_no) OVER (PARTITION BY b.symbol ORDER BY b.trade_date) - 1 AS gap
        FROM bar_days b JOIN days d USING (exchange_tz, trade_date))
SELECT symbol, exchange_tz, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_days, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM seq GROUP BY symbol, exchange_tz

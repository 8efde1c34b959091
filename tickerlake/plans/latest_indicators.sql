-- Last close, SMA20, SMA50 and RSI over the complete bars of [2024-06-20, 2024-12-20].
WITH bars AS (
  SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, bar_ts, exchange_tz, feed
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY symbol, trade_date
             ORDER BY fetched_at DESC, (feed = 'single') DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                      high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                                     if(isnan(close), NULL, close) AS close),
                 CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed))
  WHERE rn = 1),
complete AS (
  SELECT symbol, trade_date, close FROM bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL),
ranked_w AS (
  SELECT symbol, trade_date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS k,
         close - lead(close) OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS chg
  FROM complete
  WHERE trade_date >= DATE '2024-06-20' AND trade_date <= DATE '2024-12-20'),
ind AS (
  SELECT symbol, price, bars,
         CASE WHEN bars >= 50 THEN s20 END AS sma20, CASE WHEN bars >= 50 THEN s50 END AS sma50,
         CASE WHEN bars >= 50 AND loss > 0 THEN 100.0 - 100.0 / (1.0 + (gain / 14.0) / (loss / 14.0)) END AS rsi
  FROM (SELECT symbol, arg_max(close, trade_date) AS price, count(*) AS bars,
               avg(CASE WHEN k <= 20 THEN close END) AS s20, avg(CASE WHEN k <= 50 THEN close END) AS s50,
               sum(CASE WHEN k <= 14 THEN greatest(chg, 0.0) END) AS gain,
               sum(CASE WHEN k <= 14 THEN greatest(-chg, 0.0) END) AS loss
        FROM ranked_w GROUP BY symbol))
SELECT symbol, price, sma20, sma50, rsi, bars FROM ind

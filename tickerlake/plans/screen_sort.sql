-- The screen numbered by position value rounded to cents (ascending, missing last), then symbol.
WITH arch AS (SELECT *, row_number() OVER () AS row_no FROM snapshot_archive),
top AS (SELECT snapshot_date, run_ts FROM arch ORDER BY snapshot_date DESC, run_ts DESC LIMIT 1),
clean AS (
  SELECT row_no,
         CASE WHEN YahooSymbolClean IS NULL OR YahooSymbolClean = '' THEN NULL
              ELSE nullif(regexp_replace(YahooSymbolClean, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS symbol,
         nullif(regexp_replace(companyName, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS company_name, CAST(NULL AS VARCHAR) AS exchange,
         coalesce(nullif(regexp_replace(country_original, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(country_current, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '')) AS country,
         nullif(regexp_replace(main_industry, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS industry,
         monthly_pct_change, pct_change_3mo, CAST(NULL AS DOUBLE) AS pct_change_6mo, pct_change_ytd, pct_change_1yr,
         CAST(NULL AS DOUBLE) AS pct_change_5yr
  FROM arch JOIN top USING (snapshot_date, run_ts)),
universe AS (
  SELECT * EXCLUDE (row_no, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY row_no) AS rn FROM clean WHERE symbol IS NOT NULL)
  WHERE rn = 1),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, longName DESC NULLS LAST,
             shortName DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, country DESC NULLS LAST,
             currency DESC NULLS LAST, exchange DESC NULLS LAST, marketCap DESC NULLS LAST,
             sharesOutstanding DESC NULLS LAST, fiftyTwoWeekHigh DESC NULLS LAST, fiftyTwoWeekLow DESC NULLS LAST,
             trailingPE DESC NULLS LAST, dividendYield DESC NULLS LAST, beta DESC NULLS LAST,
             recommendationKey DESC NULLS LAST) AS rn
    FROM profile_pulls WHERE fetched_at < TIMESTAMPTZ '2024-12-21 00:00:00+00')
  WHERE rn = 1),
dated AS (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                                 if(isnan(close), NULL, close) AS close),
                      CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed),
fb_ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY feed, symbol, trade_date
           ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                    high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM dated WHERE trade_date >= DATE '2024-06-20' AND trade_date <= DATE '2024-12-20'),
fb_best AS (SELECT * FROM fb_ranked WHERE rn = 1),
fb_primary AS (SELECT * FROM fb_best WHERE feed = 'panel' AND open IS NOT NULL AND high IS NOT NULL
               AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL),
window_bars AS (
  SELECT symbol, trade_date, open, high, low, close, volume FROM fb_primary
  UNION ALL
  SELECT symbol, trade_date, open, high, low, close, volume FROM fb_best
  WHERE feed = 'single' AND symbol NOT IN (SELECT symbol FROM fb_primary)),
window_complete AS (
  SELECT symbol, trade_date, close FROM window_bars
  WHERE symbol IN (SELECT symbol FROM universe) AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
        AND close IS NOT NULL AND volume IS NOT NULL),
ranked_w AS (
  SELECT symbol, trade_date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS k,
         close - lead(close) OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS chg
  FROM window_complete
  WHERE trade_date >= DATE '2024-06-20' AND trade_date <= DATE '2024-12-20'),
ind AS (
  SELECT symbol, price, bars,
         CASE WHEN bars >= 50 THEN s20 END AS sma20, CASE WHEN bars >= 50 THEN s50 END AS sma50,
         CASE WHEN bars >= 50 AND loss > 0 THEN 100.0 - 100.0 / (1.0 + (gain / 14.0) / (loss / 14.0)) END AS rsi
  FROM (SELECT symbol, arg_max(close, trade_date) AS price, count(*) AS bars,
               avg(CASE WHEN k <= 20 THEN close END) AS s20, avg(CASE WHEN k <= 50 THEN close END) AS s50,
               sum(CASE WHEN k <= 14 THEN greatest(chg, 0.0) END) AS gain,
               sum(CASE WHEN k <= 14 THEN greatest(-chg, 0.0) END) AS loss
        FROM ranked_w GROUP BY symbol)),
rec AS (
  SELECT i.*,
         CASE WHEN p.recommendationKey IS NOT NULL AND p.recommendationKey <> '' THEN array_to_string(list_transform(string_split(replace(p.recommendationKey, '_', ' '), ' '), lambda x: upper(x[1]) || lower(x[2:])), ' ') ELSE CASE WHEN i.price IS NULL OR i.sma20 IS NULL OR i.sma50 IS NULL OR i.rsi IS NULL
                OR i.price = 0 OR i.sma20 = 0 OR i.sma50 = 0 OR i.rsi = 0 THEN 'Hold'
           WHEN i.rsi <= 30 AND i.price > i.sma20 AND i.sma20 > i.sma50 THEN 'Buy'
           WHEN i.rsi >= 70 AND i.price < i.sma20 AND i.sma20 < i.sma50 THEN 'Sell'
           ELSE 'Hold' END END AS recommendation,
         CASE WHEN p.recommendationKey IS NOT NULL AND p.recommendationKey <> '' THEN 'analyst' ELSE 'technical' END AS source
  FROM ind i LEFT JOIN latest p ON p.symbol = i.symbol),
screen AS (
  SELECT u.*, r.price, CASE WHEN r.price <> 0 THEN 100.0 / r.price END AS shares,
         r.price * CASE WHEN r.price <> 0 THEN 100.0 / r.price END AS position_value,
         r.rsi, r.sma20, r.sma50, r.recommendation
  FROM universe u JOIN rec r ON r.symbol = u.symbol),
screened AS (
  SELECT *, position_value / sum(position_value) OVER () * 100.0 AS weight_pct FROM screen),
sorted AS (
  SELECT *, CAST(row_number() OVER (ORDER BY round(position_value, 2) ASC NULLS LAST, symbol) AS INTEGER) AS ordinal
  FROM screened)
SELECT * FROM sorted

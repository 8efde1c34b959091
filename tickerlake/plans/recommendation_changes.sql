-- Pulls whose analyst key (empty as missing) differs from the previous pull of the ticker.
WITH d AS (SELECT DISTINCT * FROM profile_pulls),
k AS (
  SELECT symbol, fetched_at, nullif(recommendationKey, '') AS new_key,
         lag(nullif(recommendationKey, '')) OVER (PARTITION BY symbol ORDER BY fetched_at) AS previous_key,
         row_number() OVER (PARTITION BY symbol ORDER BY fetched_at) AS n
  FROM d)
SELECT symbol, fetched_at, previous_key, new_key FROM k
WHERE n > 1 AND new_key IS DISTINCT FROM previous_key

-- The cleaned table.
WITH deduped AS (
  SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, ath, last_updated, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY TRY_CAST(nullif(ingested_at, '') AS TIMESTAMP) DESC NULLS LAST, id ASC NULLS FIRST, symbol ASC NULLS FIRST, name ASC NULLS FIRST, current_price ASC NULLS FIRST, market_cap ASC NULLS FIRST, market_cap_rank ASC NULLS FIRST, total_volume ASC NULLS FIRST, high_24h ASC NULLS FIRST, low_24h ASC NULLS FIRST, price_change_24h ASC NULLS FIRST, price_change_pct_24h ASC NULLS FIRST, circulating_supply ASC NULLS FIRST, total_supply ASC NULLS FIRST, ath ASC NULLS FIRST, last_updated ASC NULLS FIRST, ingested_at ASC NULLS FIRST
    ) AS rn
    FROM coins
  ) WHERE rn = 1
),
typed AS (
  SELECT id, replace(upper(symbol), 'ẞ', 'SS') AS symbol, name, CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price, CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap, TRY_CAST(market_cap_rank AS INTEGER) AS market_cap_rank, CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END AS total_volume, CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END AS high_24h, CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END AS low_24h, CASE WHEN isnan(price_change_24h) THEN NULL ELSE price_change_24h END AS price_change_24h, CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END AS price_change_pct_24h, CASE WHEN isnan(circulating_supply) THEN NULL ELSE circulating_supply END AS circulating_supply, CASE WHEN isnan(total_supply) THEN NULL ELSE total_supply END AS total_supply, CASE WHEN isnan(ath) THEN NULL ELSE ath END AS ath, TRY_CAST(nullif(last_updated, '') AS TIMESTAMP) AS last_updated, TRY_CAST(nullif(ingested_at, '') AS TIMESTAMP) AS ingested_at
  FROM deduped
),
medians AS (SELECT quantile_cont(current_price, 0.5) AS current_price, quantile_cont(market_cap, 0.5) AS market_cap, quantile_cont(total_volume, 0.5) AS total_volume, quantile_cont(high_24h, 0.5) AS high_24h, quantile_cont(low_24h, 0.5) AS low_24h, quantile_cont(price_change_24h, 0.5) AS price_change_24h, quantile_cont(price_change_pct_24h, 0.5) AS price_change_pct_24h, quantile_cont(circulating_supply, 0.5) AS circulating_supply, quantile_cont(total_supply, 0.5) AS total_supply, quantile_cont(ath, 0.5) AS ath FROM typed),
filled AS (
  SELECT coalesce(t.id, 'unknown') AS id, coalesce(t.symbol, 'UNKNOWN') AS symbol, coalesce(t.name, 'Unknown') AS name, coalesce(t.current_price, m.current_price) AS current_price, coalesce(t.market_cap, m.market_cap) AS market_cap, t.market_cap_rank, coalesce(t.total_volume, m.total_volume) AS total_volume, coalesce(t.high_24h, m.high_24h) AS high_24h, coalesce(t.low_24h, m.low_24h) AS low_24h, coalesce(t.price_change_24h, m.price_change_24h) AS price_change_24h, round((coalesce(t.price_change_pct_24h, m.price_change_pct_24h))::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS price_change_pct_24h, coalesce(t.circulating_supply, m.circulating_supply) AS circulating_supply, coalesce(t.total_supply, m.total_supply) AS total_supply, coalesce(t.ath, m.ath) AS ath, t.last_updated, t.ingested_at,
    CASE WHEN t.market_cap_rank <= 10 THEN 'Top 10' WHEN t.market_cap_rank <= 50 THEN 'Top 50' ELSE 'Top 100' END AS tier
  FROM typed t CROSS JOIN medians m
),
cleaned AS (SELECT * FROM filled WHERE current_price > 0)
SELECT * FROM cleaned

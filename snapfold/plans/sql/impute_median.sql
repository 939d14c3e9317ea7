-- Deduplicated rows with missing measures filled by each column's median.
WITH deduped AS (
  SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, ath, last_updated, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY TRY_CAST(nullif(ingested_at, '') AS TIMESTAMP) DESC NULLS LAST, id ASC NULLS FIRST, symbol ASC NULLS FIRST, name ASC NULLS FIRST, current_price ASC NULLS FIRST, market_cap ASC NULLS FIRST, market_cap_rank ASC NULLS FIRST, total_volume ASC NULLS FIRST, high_24h ASC NULLS FIRST, low_24h ASC NULLS FIRST, price_change_24h ASC NULLS FIRST, price_change_pct_24h ASC NULLS FIRST, circulating_supply ASC NULLS FIRST, total_supply ASC NULLS FIRST, ath ASC NULLS FIRST, last_updated ASC NULLS FIRST, ingested_at ASC NULLS FIRST
    ) AS rn
    FROM coins
  ) WHERE rn = 1
),
medians AS (SELECT quantile_cont(CASE WHEN isnan(current_price) THEN NULL ELSE current_price END, 0.5) AS current_price, quantile_cont(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END, 0.5) AS market_cap, quantile_cont(CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END, 0.5) AS total_volume, quantile_cont(CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END, 0.5) AS high_24h, quantile_cont(CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END, 0.5) AS low_24h, quantile_cont(CASE WHEN isnan(price_change_24h) THEN NULL ELSE price_change_24h END, 0.5) AS price_change_24h, quantile_cont(CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END, 0.5) AS price_change_pct_24h, quantile_cont(CASE WHEN isnan(circulating_supply) THEN NULL ELSE circulating_supply END, 0.5) AS circulating_supply, quantile_cont(CASE WHEN isnan(total_supply) THEN NULL ELSE total_supply END, 0.5) AS total_supply, quantile_cont(CASE WHEN isnan(ath) THEN NULL ELSE ath END, 0.5) AS ath FROM deduped)
SELECT d.id, d.symbol, d.name, coalesce(CASE WHEN isnan(d.current_price) THEN NULL ELSE d.current_price END, m.current_price) AS current_price, coalesce(CASE WHEN isnan(d.market_cap) THEN NULL ELSE d.market_cap END, m.market_cap) AS market_cap, d.market_cap_rank, coalesce(CASE WHEN isnan(d.total_volume) THEN NULL ELSE d.total_volume END, m.total_volume) AS total_volume, coalesce(CASE WHEN isnan(d.high_24h) THEN NULL ELSE d.high_24h END, m.high_24h) AS high_24h, coalesce(CASE WHEN isnan(d.low_24h) THEN NULL ELSE d.low_24h END, m.low_24h) AS low_24h, coalesce(CASE WHEN isnan(d.price_change_24h) THEN NULL ELSE d.price_change_24h END, m.price_change_24h) AS price_change_24h, coalesce(CASE WHEN isnan(d.price_change_pct_24h) THEN NULL ELSE d.price_change_pct_24h END, m.price_change_pct_24h) AS price_change_pct_24h, coalesce(CASE WHEN isnan(d.circulating_supply) THEN NULL ELSE d.circulating_supply END, m.circulating_supply) AS circulating_supply, coalesce(CASE WHEN isnan(d.total_supply) THEN NULL ELSE d.total_supply END, m.total_supply) AS total_supply, coalesce(CASE WHEN isnan(d.ath) THEN NULL ELSE d.ath END, m.ath) AS ath, d.last_updated, d.ingested_at
FROM deduped d CROSS JOIN medians m

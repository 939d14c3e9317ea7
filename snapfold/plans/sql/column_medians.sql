-- Exact median of each measure over the deduplicated rows.
WITH deduped AS (
  SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, ath, last_updated, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY TRY_CAST(nullif(ingested_at, '') AS TIMESTAMP) DESC NULLS LAST, id ASC NULLS FIRST, symbol ASC NULLS FIRST, name ASC NULLS FIRST, current_price ASC NULLS FIRST, market_cap ASC NULLS FIRST, market_cap_rank ASC NULLS FIRST, total_volume ASC NULLS FIRST, high_24h ASC NULLS FIRST, low_24h ASC NULLS FIRST, price_change_24h ASC NULLS FIRST, price_change_pct_24h ASC NULLS FIRST, circulating_supply ASC NULLS FIRST, total_supply ASC NULLS FIRST, ath ASC NULLS FIRST, last_updated ASC NULLS FIRST, ingested_at ASC NULLS FIRST
    ) AS rn
    FROM coins
  ) WHERE rn = 1
)
SELECT 'current_price' AS column_name, count(CASE WHEN isnan(current_price) THEN NULL ELSE current_price END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(current_price) THEN NULL ELSE current_price END, 0.5)::DOUBLE AS median FROM deduped
UNION ALL
SELECT 'market_cap' AS column_name, count(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END, 0.5)::DOUBLE AS median FROM deduped
UNION ALL
SELECT 'total_volume' AS column_name, count(CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END, 0.5)::DOUBLE AS median FROM deduped
UNION ALL
SELECT 'high_24h' AS column_name, count(CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END, 0.5)::DOUBLE AS median FROM deduped
UNION ALL
SELECT 'low_24h' AS column_name, count(CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END, 0.5)::DOUBLE AS median FROM deduped
UNION ALL
SELECT 'price_change_24h' AS column_name, count(CASE WHEN isnan(price_change_24h) THEN NULL ELSE price_change_24h END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(price_change_24h) THEN NULL ELSE price_change_24h END, 0.5)::DOUBLE AS median FROM deduped
UNION ALL
SELECT 'price_change_pct_24h' AS column_name, count(CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END, 0.5)::DOUBLE AS median FROM deduped
UNION ALL
SELECT 'circulating_supply' AS column_name, count(CASE WHEN isnan(circulating_supply) THEN NULL ELSE circulating_supply END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(circulating_supply) THEN NULL ELSE circulating_supply END, 0.5)::DOUBLE AS median FROM deduped
UNION ALL
SELECT 'total_supply' AS column_name, count(CASE WHEN isnan(total_supply) THEN NULL ELSE total_supply END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(total_supply) THEN NULL ELSE total_supply END, 0.5)::DOUBLE AS median FROM deduped
UNION ALL
SELECT 'ath' AS column_name, count(CASE WHEN isnan(ath) THEN NULL ELSE ath END)::BIGINT AS non_missing, quantile_cont(CASE WHEN isnan(ath) THEN NULL ELSE ath END, 0.5)::DOUBLE AS median FROM deduped

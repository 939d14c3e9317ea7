-- Measures with NaN as NULL, rank as INTEGER.
SELECT id, symbol, name, CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price, CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap, TRY_CAST(market_cap_rank AS INTEGER) AS market_cap_rank, CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END AS total_volume, CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END AS high_24h, CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END AS low_24h, CASE WHEN isnan(price_change_24h) THEN NULL ELSE price_change_24h END AS price_change_24h, CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END AS price_change_pct_24h, CASE WHEN isnan(circulating_supply) THEN NULL ELSE circulating_supply END AS circulating_supply, CASE WHEN isnan(total_supply) THEN NULL ELSE total_supply END AS total_supply, CASE WHEN isnan(ath) THEN NULL ELSE ath END AS ath, last_updated, ingested_at
FROM coins

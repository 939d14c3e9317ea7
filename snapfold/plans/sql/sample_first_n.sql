-- First 20 stored rows by rank (NULLs first), id, then every column.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY market_cap_rank ASC NULLS FIRST, id ASC NULLS FIRST, symbol ASC NULLS FIRST, name ASC NULLS FIRST, current_price ASC NULLS FIRST, market_cap ASC NULLS FIRST, total_volume ASC NULLS FIRST, high_24h ASC NULLS FIRST, low_24h ASC NULLS FIRST, price_change_24h ASC NULLS FIRST, price_change_pct_24h ASC NULLS FIRST, circulating_supply ASC NULLS FIRST, total_supply ASC NULLS FIRST, ath ASC NULLS FIRST, last_updated ASC NULLS FIRST, ingested_at ASC NULLS FIRST)::INTEGER AS ord, *
  FROM coins
) WHERE ord <= 20

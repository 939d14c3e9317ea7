-- One row per id: latest ingested_at, then smallest remaining columns.
WITH deduped AS (
  SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, ath, last_updated, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY TRY_CAST(nullif(ingested_at, '') AS TIMESTAMP) DESC NULLS LAST, id ASC NULLS FIRST, symbol ASC NULLS FIRST, name ASC NULLS FIRST, current_price ASC NULLS FIRST, market_cap ASC NULLS FIRST, market_cap_rank ASC NULLS FIRST, total_volume ASC NULLS FIRST, high_24h ASC NULLS FIRST, low_24h ASC NULLS FIRST, price_change_24h ASC NULLS FIRST, price_change_pct_24h ASC NULLS FIRST, circulating_supply ASC NULLS FIRST, total_supply ASC NULLS FIRST, ath ASC NULLS FIRST, last_updated ASC NULLS FIRST, ingested_at ASC NULLS FIRST
    ) AS rn
    FROM coins
  ) WHERE rn = 1
)
SELECT * FROM deduped

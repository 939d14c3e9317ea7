-- The current-state table rebuilt from every landed record.
WITH batch AS (
  SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_percentage_24h AS price_change_pct_24h, circulating_supply, total_supply, ath, last_updated, '2031-07-05T06:00:00.000000' AS ingested_at, landed_at, batch_file, position
  FROM market_snapshots
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY landed_at, batch_file, position) AS first_rn,
    row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, batch_file DESC, position DESC) AS last_rn
  FROM batch WHERE id IS NOT NULL
),
first_rec AS (SELECT id, symbol, name FROM ranked WHERE first_rn = 1),
last_rec AS (SELECT * FROM ranked WHERE last_rn = 1)
SELECT f.id, f.symbol, f.name, l.current_price, l.market_cap, l.market_cap_rank, l.total_volume, l.high_24h, l.low_24h, l.price_change_24h, l.price_change_pct_24h, l.circulating_supply, l.total_supply, l.ath, l.last_updated, l.ingested_at
FROM first_rec f JOIN last_rec l ON f.id = l.id
UNION ALL
SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, ath, last_updated, ingested_at FROM batch WHERE id IS NULL

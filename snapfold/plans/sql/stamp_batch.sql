-- Landed records stamped with one ingest time.
SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_percentage_24h AS price_change_pct_24h, circulating_supply, total_supply, ath, last_updated, '2031-07-05T06:00:00.000000' AS ingested_at
FROM market_snapshots

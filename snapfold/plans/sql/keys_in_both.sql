-- Ids on both sides (NULL is a value).
SELECT id FROM market_snapshots INTERSECT SELECT id FROM coins

-- Landed ids the stored table lacks (NULL is a value).
SELECT id FROM market_snapshots EXCEPT SELECT id FROM coins

-- Stored ids absent from the landed records (NULL is a value).
SELECT id FROM coins EXCEPT SELECT id FROM market_snapshots

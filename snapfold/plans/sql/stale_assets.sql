-- Stored rows with a non-null id that no landed record carries.
SELECT c.* FROM coins c
WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM market_snapshots s WHERE s.id = c.id)

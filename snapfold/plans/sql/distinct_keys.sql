-- Distinct ids per side; NULL once per side.
SELECT DISTINCT 'source' AS side, id FROM market_snapshots
UNION ALL
SELECT DISTINCT 'target' AS side, id FROM coins

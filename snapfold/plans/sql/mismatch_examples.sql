-- Per side of the mismatch: non-null count and the ten smallest ids.
WITH so AS (SELECT id FROM market_snapshots WHERE id IS NOT NULL EXCEPT SELECT id FROM coins),
tt AS (SELECT id FROM coins WHERE id IS NOT NULL EXCEPT SELECT id FROM market_snapshots)
SELECT 'only_in_source' AS side, (SELECT count(*) FROM so)::BIGINT AS n,
  coalesce((SELECT string_agg(id, ', ' ORDER BY id) FROM (SELECT id FROM so ORDER BY id LIMIT 10)), '') AS examples
UNION ALL
SELECT 'only_in_target' AS side, (SELECT count(*) FROM tt)::BIGINT AS n,
  coalesce((SELECT string_agg(id, ', ' ORDER BY id) FROM (SELECT id FROM tt ORDER BY id LIMIT 10)), '') AS examples

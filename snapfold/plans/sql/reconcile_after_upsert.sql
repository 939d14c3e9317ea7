-- Landed ids against the stored ids after the upsert (which only adds ids).
WITH s AS (SELECT DISTINCT id FROM market_snapshots),
t AS (SELECT id FROM coins UNION SELECT id FROM market_snapshots),
so AS (SELECT id FROM s EXCEPT SELECT id FROM t),
tt AS (SELECT id FROM t EXCEPT SELECT id FROM s)
SELECT (SELECT count(*) FROM s)::BIGINT AS batch_keys,
  (SELECT count(*) FROM t)::BIGINT AS table_keys,
  (SELECT count(*) FROM (SELECT id FROM s INTERSECT SELECT id FROM t))::BIGINT AS in_both,
  (SELECT count(*) FROM so)::BIGINT AS only_in_batch,
  (SELECT count(*) FROM tt)::BIGINT AS only_in_table,
  ((SELECT count(*) FROM so) = 0 AND (SELECT count(*) FROM tt) = 0) AS ok

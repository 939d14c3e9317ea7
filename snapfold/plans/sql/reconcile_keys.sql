-- Key set sizes and the verdict.
WITH s AS (SELECT DISTINCT id FROM market_snapshots),
t AS (SELECT DISTINCT id FROM coins),
b AS (SELECT id FROM s INTERSECT SELECT id FROM t),
so AS (SELECT id FROM s EXCEPT SELECT id FROM t),
tt AS (SELECT id FROM t EXCEPT SELECT id FROM s)
SELECT (SELECT count(*) FROM s)::BIGINT AS source_keys,
  (SELECT count(*) FROM t)::BIGINT AS target_keys,
  (SELECT count(*) FROM b)::BIGINT AS in_both,
  (SELECT count(*) FROM so)::BIGINT AS only_in_source,
  (SELECT count(*) FROM tt)::BIGINT AS only_in_target,
  ((SELECT count(*) FROM so) = 0 AND (SELECT count(*) FROM tt) = 0) AS ok

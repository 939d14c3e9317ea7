-- Per landed file, its ids against the table right after applying it.
WITH files AS (SELECT batch_file, min(landed_at) AS landed_at FROM market_snapshots GROUP BY batch_file),
file_keys AS (SELECT DISTINCT batch_file, id FROM market_snapshots),
batch_keys AS (SELECT batch_file, count(*) AS batch_keys FROM file_keys GROUP BY batch_file),
stored AS (SELECT DISTINCT id FROM coins),
first_file AS (
  SELECT id, batch_file FROM (
    SELECT k.id, k.batch_file, row_number() OVER (PARTITION BY k.id ORDER BY f.landed_at, f.batch_file) AS rn
    FROM file_keys k JOIN files f USING (batch_file)
  ) WHERE rn = 1
),
new_keys AS (
  SELECT batch_file, count(*) AS n FROM first_file ff
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.id IS NOT DISTINCT FROM ff.id)
  GROUP BY batch_file
),
running AS (
  SELECT f.batch_file, f.landed_at, b.batch_keys,
    (SELECT count(*) FROM stored) + sum(coalesce(n.n, 0)) OVER (ORDER BY f.landed_at, f.batch_file ROWS UNBOUNDED PRECEDING) AS table_keys
  FROM files f JOIN batch_keys b USING (batch_file) LEFT JOIN new_keys n USING (batch_file)
)
SELECT batch_file, landed_at, batch_keys::BIGINT AS batch_keys, table_keys::BIGINT AS table_keys,
  batch_keys::BIGINT AS in_both, 0::BIGINT AS only_in_batch, (table_keys - batch_keys)::BIGINT AS only_in_table,
  table_keys = batch_keys AS ok
FROM running

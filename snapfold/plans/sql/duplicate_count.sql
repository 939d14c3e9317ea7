-- Rows beyond one per id (NULL ids count as one id).
SELECT count(*)::BIGINT AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT id FROM coins))::BIGINT AS distinct_ids,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM coins)))::BIGINT AS duplicates
FROM coins

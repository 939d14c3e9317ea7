-- Rows and columns of each table.
SELECT 'market_snapshots' AS table_name, count(*)::BIGINT AS row_count, 18 AS column_count FROM market_snapshots
UNION ALL SELECT 'api_pages', count(*)::BIGINT, 3 FROM api_pages
UNION ALL SELECT 'coins', count(*)::BIGINT, 16 FROM coins
UNION ALL SELECT 'lookup_files', count(*)::BIGINT, 6 FROM lookup_files

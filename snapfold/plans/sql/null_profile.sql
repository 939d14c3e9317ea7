-- Missing values per column (NaN counts in double columns).
SELECT 1::INTEGER AS col_no, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL)::BIGINT AS missing FROM coins
UNION ALL
SELECT 2::INTEGER AS col_no, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL)::BIGINT AS missing FROM coins
UNION ALL
SELECT 3::INTEGER AS col_no, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL)::BIGINT AS missing FROM coins
UNION ALL
SELECT 4::INTEGER AS col_no, 'current_price' AS column_name, count(*) FILTER (WHERE current_price IS NULL OR isnan(current_price))::BIGINT AS missing FROM coins
UNION ALL
SELECT 5::INTEGER AS col_no, 'market_cap' AS column_name, count(*) FILTER (WHERE market_cap IS NULL OR isnan(market_cap))::BIGINT AS missing FROM coins
UNION ALL
SELECT 6::INTEGER AS col_no, 'market_cap_rank' AS column_name, count(*) FILTER (WHERE market_cap_rank IS NULL)::BIGINT AS missing FROM coins
UNION ALL
SELECT 7::INTEGER AS col_no, 'total_volume' AS column_name, count(*) FILTER (WHERE total_volume IS NULL OR isnan(total_volume))::BIGINT AS missing FROM coins
UNION ALL
SELECT 8::INTEGER AS col_no, 'high_24h' AS column_name, count(*) FILTER (WHERE high_24h IS NULL OR isnan(high_24h))::BIGINT AS missing FROM coins
UNION ALL
SELECT 9::INTEGER AS col_no, 'low_24h' AS column_name, count(*) FILTER (WHERE low_24h IS NULL OR isnan(low_24h))::BIGINT AS missing FROM coins
UNION ALL
SELECT 10::INTEGER AS col_no, 'price_change_24h' AS column_name, count(*) FILTER (WHERE price_change_24h IS NULL OR isnan(price_change_24h))::BIGINT AS missing FROM coins
UNION ALL
SELECT 11::INTEGER AS col_no, 'price_change_pct_24h' AS column_name, count(*) FILTER (WHERE price_change_pct_24h IS NULL OR isnan(price_change_pct_24h))::BIGINT AS missing FROM coins
UNION ALL
SELECT 12::INTEGER AS col_no, 'circulating_supply' AS column_name, count(*) FILTER (WHERE circulating_supply IS NULL OR isnan(circulating_supply))::BIGINT AS missing FROM coins
UNION ALL
SELECT 13::INTEGER AS col_no, 'total_supply' AS column_name, count(*) FILTER (WHERE total_supply IS NULL OR isnan(total_supply))::BIGINT AS missing FROM coins
UNION ALL
SELECT 14::INTEGER AS col_no, 'ath' AS column_name, count(*) FILTER (WHERE ath IS NULL OR isnan(ath))::BIGINT AS missing FROM coins
UNION ALL
SELECT 15::INTEGER AS col_no, 'last_updated' AS column_name, count(*) FILTER (WHERE last_updated IS NULL)::BIGINT AS missing FROM coins
UNION ALL
SELECT 16::INTEGER AS col_no, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL)::BIGINT AS missing FROM coins

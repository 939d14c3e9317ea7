-- Summary statistics of seven measures before cleaning.
SELECT 'current_price' AS column_name, count(CASE WHEN isnan(current_price) THEN NULL ELSE current_price END)::BIGINT AS cnt, avg(CASE WHEN isnan(current_price) THEN NULL ELSE current_price END) AS mean, stddev_samp(CASE WHEN isnan(current_price) THEN NULL ELSE current_price END) AS stddev, min(CASE WHEN isnan(current_price) THEN NULL ELSE current_price END) AS min, max(CASE WHEN isnan(current_price) THEN NULL ELSE current_price END) AS max FROM coins
UNION ALL
SELECT 'market_cap' AS column_name, count(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END)::BIGINT AS cnt, avg(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END) AS mean, stddev_samp(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END) AS stddev, min(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END) AS min, max(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END) AS max FROM coins
UNION ALL
SELECT 'total_volume' AS column_name, count(CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END)::BIGINT AS cnt, avg(CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END) AS mean, stddev_samp(CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END) AS stddev, min(CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END) AS min, max(CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END) AS max FROM coins
UNION ALL
SELECT 'high_24h' AS column_name, count(CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END)::BIGINT AS cnt, avg(CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END) AS mean, stddev_samp(CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END) AS stddev, min(CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END) AS min, max(CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END) AS max FROM coins
UNION ALL
SELECT 'low_24h' AS column_name, count(CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END)::BIGINT AS cnt, avg(CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END) AS mean, stddev_samp(CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END) AS stddev, min(CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END) AS min, max(CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END) AS max FROM coins
UNION ALL
SELECT 'price_change_pct_24h' AS column_name, count(CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END)::BIGINT AS cnt, avg(CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END) AS mean, stddev_samp(CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END) AS stddev, min(CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END) AS min, max(CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END) AS max FROM coins
UNION ALL
SELECT 'ath' AS column_name, count(CASE WHEN isnan(ath) THEN NULL ELSE ath END)::BIGINT AS cnt, avg(CASE WHEN isnan(ath) THEN NULL ELSE ath END) AS mean, stddev_samp(CASE WHEN isnan(ath) THEN NULL ELSE ath END) AS stddev, min(CASE WHEN isnan(ath) THEN NULL ELSE ath END) AS min, max(CASE WHEN isnan(ath) THEN NULL ELSE ath END) AS max FROM coins

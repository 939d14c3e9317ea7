-- Tier label from the rank.
SELECT id, market_cap_rank, CASE WHEN market_cap_rank <= 10 THEN 'Top 10' WHEN market_cap_rank <= 50 THEN 'Top 50' ELSE 'Top 100' END AS tier FROM coins

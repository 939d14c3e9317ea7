-- Requested columns that exist (website does not).
SELECT id, name, current_price, market_cap_rank FROM coins

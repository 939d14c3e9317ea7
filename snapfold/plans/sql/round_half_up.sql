-- Percentage rounded to 4 places, halves away from zero on the shortest decimal text.
SELECT id, CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END AS price_change_pct_24h,
  round((CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS rounded
FROM coins

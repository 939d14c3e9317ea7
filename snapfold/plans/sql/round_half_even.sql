-- Percentage rounded to 4 places, halves to even, scaled in double.
SELECT id, CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END AS price_change_pct_24h,
  round_even((CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END) * 10000.0, 0) / 10000.0 AS rounded
FROM coins

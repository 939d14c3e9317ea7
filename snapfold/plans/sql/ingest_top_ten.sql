-- Ten best-ranked stored rows (NULL ranks last).
SELECT ord, market_cap_rank, name, id FROM (
  SELECT row_number() OVER (ORDER BY market_cap_rank ASC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST)::INTEGER AS ord, *
  FROM coins
) WHERE ord <= 10

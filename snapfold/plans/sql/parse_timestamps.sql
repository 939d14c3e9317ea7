-- ISO texts parsed as UTC timestamps; bad or empty text gives NULL.
SELECT id,
  TRY_CAST(nullif(last_updated, '') AS TIMESTAMP) AS last_updated_ts,
  TRY_CAST(nullif(ingested_at, '') AS TIMESTAMP) AS ingested_at_ts
FROM coins

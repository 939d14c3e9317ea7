-- One record per element of every valid page; numbers sent as text are cast when decimal.
WITH pages AS (
  SELECT file_name, landed_at, trim(body, E' \t\n\r') AS body FROM api_pages
  WHERE json_valid(trim(body, E' \t\n\r')) AND json_type(trim(body, E' \t\n\r')) = 'ARRAY'
),
elements AS (
  SELECT file_name, landed_at, unnest(arr) AS rec, generate_subscripts(arr, 1) - 1 AS position
  FROM (SELECT file_name, landed_at, CAST(body AS JSON[]) AS arr FROM pages)
),
valid AS (
  SELECT * FROM elements e
  WHERE NOT EXISTS (
    SELECT 1 FROM elements o
    WHERE o.file_name = e.file_name AND json_type(o.rec) <> 'OBJECT'
  )
)
SELECT file_name, landed_at, position::INTEGER AS position,
  json_extract_string(rec, '$.id') AS id,
  json_extract_string(rec, '$.symbol') AS symbol,
  json_extract_string(rec, '$.name') AS name,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.current_price'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.current_price') AS DOUBLE) END AS current_price,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.market_cap'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.market_cap') AS DOUBLE) END AS market_cap,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.market_cap_rank'), '[+-]?\d+') THEN TRY_CAST(json_extract_string(rec, '$.market_cap_rank') AS BIGINT)
       WHEN regexp_full_match(json_extract_string(rec, '$.market_cap_rank'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND TRY_CAST(json_extract_string(rec, '$.market_cap_rank') AS DOUBLE) = floor(TRY_CAST(json_extract_string(rec, '$.market_cap_rank') AS DOUBLE))
       THEN TRY_CAST(TRY_CAST(json_extract_string(rec, '$.market_cap_rank') AS DOUBLE) AS BIGINT) END AS market_cap_rank,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.total_volume'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.total_volume') AS DOUBLE) END AS total_volume,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.high_24h'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.high_24h') AS DOUBLE) END AS high_24h,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.low_24h'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.low_24h') AS DOUBLE) END AS low_24h,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.price_change_24h'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.price_change_24h') AS DOUBLE) END AS price_change_24h,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.price_change_percentage_24h'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.price_change_percentage_24h') AS DOUBLE) END AS price_change_percentage_24h,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.circulating_supply'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.circulating_supply') AS DOUBLE) END AS circulating_supply,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.total_supply'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.total_supply') AS DOUBLE) END AS total_supply,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.ath'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(json_extract_string(rec, '$.ath') AS DOUBLE) END AS ath,
  json_extract_string(rec, '$.last_updated') AS last_updated
FROM valid

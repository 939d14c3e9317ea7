-- Categories: one row per element of the landed JSON arrays; strings kept exactly.
WITH elements AS (
  SELECT unnest(CAST(json(body) AS JSON[])) AS rec
  FROM lookup_files WHERE kind = 'categories'
)
SELECT json_extract_string(rec, '$.id') AS id,
  json_extract_string(rec, '$.category') AS category,
  json_extract_string(rec, '$.sector') AS sector,
  json_extract_string(rec, '$.consensus') AS consensus,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.founded_year'), '[+-]?\d+')
    THEN TRY_CAST(json_extract_string(rec, '$.founded_year') AS INTEGER) END AS founded_year
FROM elements

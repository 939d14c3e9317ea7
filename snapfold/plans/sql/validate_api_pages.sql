-- Status of every landed page: a JSON array of objects is ok, a JSON object an error, else invalid.
WITH pages AS (
  SELECT file_name, landed_at, trim(body, E' \t\n\r') AS body,
    json_valid(trim(body, E' \t\n\r')) AS valid
  FROM api_pages
),
typed AS (
  SELECT *,
    CASE WHEN valid THEN json_type(body) END AS kind,
    CASE WHEN valid AND json_type(body) = 'ARRAY'
      THEN list_bool_and(list_transform(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
    END AS all_objects
  FROM pages
)
SELECT file_name, landed_at,
  CASE WHEN kind = 'ARRAY' AND coalesce(all_objects, true) THEN 'ok'
       WHEN kind = 'OBJECT' THEN 'error'
       ELSE 'invalid' END AS status,
  CASE WHEN kind = 'ARRAY' AND coalesce(all_objects, true) THEN json_array_length(body) ELSE 0 END::INTEGER AS records,
  CASE WHEN kind = 'OBJECT' THEN TRY_CAST(json_extract_string(body, '$.status.error_code') AS INTEGER) END AS error_code
FROM typed

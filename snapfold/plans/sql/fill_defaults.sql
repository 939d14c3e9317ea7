-- Text keys and labels with defaults for NULL.
SELECT coalesce(id, 'unknown') AS id, coalesce(symbol, 'UNKNOWN') AS symbol, coalesce(name, 'Unknown') AS name
FROM coins

-- Arrival time of each landed file as ISO text and as a report label (UTC).
SELECT batch_file,
  replace(strftime(min(landed_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS landed_iso,
  strftime(min(landed_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS landed_label
FROM market_snapshots GROUP BY batch_file

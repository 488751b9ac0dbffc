-- vm_network_rates: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH rows AS (
  SELECT DISTINCT resource_id, counter_name, timestamp, message_id, counter_volume FROM meter_samples
  WHERE counter_type = 'cumulative' AND resource_id IS NOT NULL AND counter_volume IS NOT NULL
    AND counter_name IN ('network.incoming.bytes', 'network.outgoing.bytes')),
pairs AS (
  SELECT *, lag(timestamp) OVER w AS prev_ts, lag(counter_volume) OVER w AS prev_vol FROM rows
  WINDOW w AS (PARTITION BY resource_id, counter_name ORDER BY timestamp, message_id)),
intervals AS (
  SELECT resource_id, counter_name, date_trunc('hour', timestamp) AS hour_start,
         counter_volume - prev_vol AS bytes, date_diff('microsecond', prev_ts, timestamp) / 1e6 AS secs
  FROM pairs WHERE prev_ts IS NOT NULL AND prev_ts <> timestamp AND counter_volume >= prev_vol)
SELECT resource_id, hour_start,
       sum(bytes) FILTER (WHERE counter_name = 'network.incoming.bytes')
         / sum(secs) FILTER (WHERE counter_name = 'network.incoming.bytes') AS incoming_bytes_per_sec,
       sum(bytes) FILTER (WHERE counter_name = 'network.outgoing.bytes')
         / sum(secs) FILTER (WHERE counter_name = 'network.outgoing.bytes') AS outgoing_bytes_per_sec,
       count(*) AS interval_count
FROM intervals GROUP BY 1, 2

-- vm_reboot_events: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH rows AS (
  SELECT DISTINCT resource_id, timestamp, message_id, counter_volume FROM meter_samples
  WHERE counter_name = 'cpu' AND resource_id IS NOT NULL AND counter_volume IS NOT NULL),
pairs AS (
  SELECT *, lag(timestamp) OVER w AS prev_ts, lag(counter_volume) OVER w AS prev_vol FROM rows
  WINDOW w AS (PARTITION BY resource_id ORDER BY timestamp, message_id))
SELECT resource_id, timestamp AS reboot_at, prev_ts AS previous_at, prev_vol AS volume_before,
       counter_volume AS volume_after
FROM pairs WHERE prev_ts IS NOT NULL AND prev_ts <> timestamp AND counter_volume < prev_vol

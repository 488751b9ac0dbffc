-- cumulative_meter_rates: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH rows AS (
  SELECT DISTINCT resource_id, counter_name, timestamp, message_id, counter_volume FROM meter_samples
  WHERE counter_type = 'cumulative' AND resource_id IS NOT NULL AND counter_volume IS NOT NULL),
pairs AS (
  SELECT *, lag(timestamp) OVER w AS prev_ts, lag(counter_volume) OVER w AS prev_vol FROM rows
  WINDOW w AS (PARTITION BY resource_id, counter_name ORDER BY timestamp, message_id))
SELECT resource_id, counter_name, prev_ts AS interval_start, timestamp AS interval_end,
       (counter_volume - prev_vol) / (date_diff('microsecond', prev_ts, timestamp) / 1e6) AS rate
FROM pairs WHERE prev_ts IS NOT NULL AND prev_ts <> timestamp AND counter_volume >= prev_vol

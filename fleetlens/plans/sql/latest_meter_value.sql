-- latest_meter_value: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT resource_id, counter_name, timestamp, counter_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_id, counter_name
                               ORDER BY timestamp DESC, recorded_at DESC, message_id DESC) AS rn
  FROM meter_samples WHERE resource_id IS NOT NULL AND timestamp <= TIMESTAMP '2026-05-05 00:15:00') AS r
WHERE rn = 1

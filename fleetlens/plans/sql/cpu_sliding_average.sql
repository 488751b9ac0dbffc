-- cpu_sliding_average: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH rows AS (
  SELECT resource_id, counter_volume, time_bucket(INTERVAL 15 MINUTE, timestamp) AS b
  FROM meter_samples WHERE counter_name = 'cpu_util' AND resource_id IS NOT NULL),
placed AS (
  SELECT resource_id, counter_volume, b AS window_start FROM rows
  UNION ALL SELECT resource_id, counter_volume, b - INTERVAL 15 MINUTE FROM rows
  UNION ALL SELECT resource_id, counter_volume, b - INTERVAL 30 MINUTE FROM rows
  UNION ALL SELECT resource_id, counter_volume, b - INTERVAL 45 MINUTE FROM rows)
SELECT resource_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       avg(coalesce(counter_volume, 0)) AS cpu_utilization, count(*) AS sample_count
FROM placed GROUP BY 1, 2

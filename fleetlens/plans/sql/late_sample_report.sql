-- late_sample_report: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH d AS (
  SELECT counter_name, date_trunc('hour', timestamp) AS hour_start,
         date_diff('microsecond', timestamp, recorded_at) / 1e6 AS delay FROM meter_samples)
SELECT counter_name, hour_start, count(*) FILTER (WHERE delay > 300) AS late_count, count(*) AS total_count,
       max(delay) AS max_delay_seconds
FROM d GROUP BY 1, 2 HAVING count(*) FILTER (WHERE delay > 300) > 0

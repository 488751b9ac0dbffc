-- top_busy_vms: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH cpu1 AS (
  SELECT resource_id, avg(coalesce(counter_volume, 0)) AS cpu_utilization FROM meter_samples
  WHERE counter_name = 'cpu_util' AND resource_id IS NOT NULL AND timestamp BETWEEN TIMESTAMP '2026-05-04 23:15:00' AND TIMESTAMP '2026-05-05 00:15:00'
  GROUP BY 1)
SELECT CAST(rank AS INT) AS rank, resource_id, cpu_utilization FROM (
  SELECT *, row_number() OVER (ORDER BY cpu_utilization DESC, resource_id) AS rank FROM cpu1) AS r
WHERE rank <= 10

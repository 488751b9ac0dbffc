-- cpu_anomaly_hours: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH hourly AS (
  SELECT resource_id, date_trunc('hour', timestamp) AS hour_start, avg(coalesce(counter_volume, 0)) AS cpu_utilization
  FROM meter_samples WHERE counter_name = 'cpu_util' AND resource_id IS NOT NULL GROUP BY 1, 2),
usual AS (SELECT *, avg(cpu_utilization) OVER (PARTITION BY resource_id) AS usual_cpu FROM hourly),
judged AS (SELECT *, sqrt(avg((cpu_utilization - usual_cpu) ** 2) OVER (PARTITION BY resource_id)) AS deviation FROM usual)
SELECT resource_id, hour_start, cpu_utilization, usual_cpu, (cpu_utilization - usual_cpu) / deviation AS score
FROM judged WHERE abs(cpu_utilization - usual_cpu) > 3 * deviation AND abs(cpu_utilization - usual_cpu) > 1e-9 * abs(usual_cpu)

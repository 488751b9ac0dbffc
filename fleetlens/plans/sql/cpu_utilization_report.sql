-- cpu_utilization_report: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT resource_id, avg(coalesce(counter_volume, 0)) AS cpu_utilization FROM meter_samples
WHERE counter_name = 'cpu_util' AND timestamp BETWEEN TIMESTAMP '2026-05-04 23:15:00' AND TIMESTAMP '2026-05-05 00:15:00'
  AND resource_id IN (SELECT resource_id FROM vm_ids)
GROUP BY resource_id

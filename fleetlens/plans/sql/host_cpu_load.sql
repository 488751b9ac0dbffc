-- host_cpu_load: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH info AS (
  SELECT resource_id, project, user_name, hostname FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_id
                                 ORDER BY project NULLS FIRST, user_name NULLS FIRST, hostname NULLS FIRST) AS rn
    FROM vm_info) AS v WHERE rn = 1),
cpu1 AS (
  SELECT resource_id, avg(coalesce(counter_volume, 0)) AS cpu_utilization FROM meter_samples
  WHERE counter_name = 'cpu_util' AND resource_id IS NOT NULL AND timestamp BETWEEN TIMESTAMP '2026-05-04 23:15:00' AND TIMESTAMP '2026-05-05 00:15:00'
  GROUP BY 1),
enriched AS (
  SELECT c.resource_id, c.cpu_utilization, f.project, f.user_name, f.hostname
  FROM cpu1 AS c JOIN info AS f USING (resource_id))
SELECT hostname, count(*) AS vm_count, sum(cpu_utilization) AS total_cpu, max(cpu_utilization) AS max_cpu
FROM enriched GROUP BY hostname

-- silent_vms: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT DISTINCT resource_id, id FROM vm_ids
WHERE resource_id NOT IN (
  SELECT resource_id FROM meter_samples
  WHERE counter_name = 'cpu_util' AND timestamp BETWEEN TIMESTAMP '2026-05-04 23:15:00' AND TIMESTAMP '2026-05-05 00:15:00' AND resource_id IS NOT NULL)

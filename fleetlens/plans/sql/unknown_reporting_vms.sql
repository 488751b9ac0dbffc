-- unknown_reporting_vms: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT resource_id, count(*) AS sample_count, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM meter_samples
WHERE resource_id IS NOT NULL AND resource_id NOT IN (SELECT resource_id FROM vm_ids)
GROUP BY 1

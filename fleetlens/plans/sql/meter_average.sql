-- meter_average: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT resource_id, avg(coalesce(counter_volume, 0)) AS avg_volume, count(*) AS sample_count
FROM meter_samples
WHERE counter_name = 'memory.usage' AND resource_id IS NOT NULL
  AND timestamp BETWEEN TIMESTAMP '2026-05-04 06:00:00' AND TIMESTAMP '2026-05-04 18:00:00'
GROUP BY resource_id

-- meter_average_skip_nulls: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT resource_id, avg(counter_volume) AS avg_volume, count(counter_volume) AS value_count,
       count(*) AS sample_count
FROM meter_samples
WHERE counter_name = 'cpu_util' AND resource_id IS NOT NULL AND timestamp BETWEEN TIMESTAMP '2026-05-04 23:15:00' AND TIMESTAMP '2026-05-05 00:15:00'
GROUP BY resource_id

-- cpu_hourly_average: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT resource_id, date_trunc('hour', timestamp) AS hour_start,
       avg(coalesce(counter_volume, 0)) AS cpu_utilization, count(*) AS sample_count
FROM meter_samples WHERE counter_name = 'cpu_util' AND resource_id IS NOT NULL
GROUP BY 1, 2

-- meter_daily_summary: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT resource_id, counter_name, CAST(timestamp AS DATE) AS day, count(*) AS sample_count,
       count(*) - count(counter_volume) AS null_count, min(counter_volume) AS min_volume,
       max(counter_volume) AS max_volume, avg(counter_volume) AS avg_volume
FROM meter_samples WHERE resource_id IS NOT NULL GROUP BY 1, 2, 3

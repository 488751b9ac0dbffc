-- meter_sample_validation: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT resource_id, counter_name, counter_volume, timestamp,
       CASE WHEN resource_id IS NULL THEN 'null_resource_id'
            WHEN counter_name <> lower(trim(counter_name)) THEN 'malformed_meter' END AS problem
FROM meter_samples

-- meter_sample_dedup: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT DISTINCT message_id, resource_id, counter_name, counter_type, counter_unit, counter_volume,
       timestamp, recorded_at, project_id, user_id, resource_metadata
FROM meter_samples

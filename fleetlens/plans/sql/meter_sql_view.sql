-- meter_sql_view: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT * FROM meter_samples WHERE counter_name = 'cpu_util'

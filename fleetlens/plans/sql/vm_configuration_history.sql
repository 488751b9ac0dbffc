-- vm_configuration_history: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH told AS (
  SELECT resource_id, timestamp, recorded_at, message_id, resource_metadata AS m FROM meter_samples
  WHERE resource_id IS NOT NULL AND json_valid(resource_metadata) AND json_type(resource_metadata) = 'OBJECT'),
rows AS (
  SELECT resource_id, timestamp,
         CASE WHEN json_type(m, '$.instance_host') = 'VARCHAR' THEN json_extract_string(m, '$.instance_host') END AS hostname,
         CASE WHEN json_type(m, '$.flavor') = 'VARCHAR' THEN json_extract_string(m, '$.flavor') END AS flavor,
         CASE WHEN json_type(m, '$.state') = 'VARCHAR' THEN json_extract_string(m, '$.state') END AS state
  FROM told QUALIFY row_number() OVER (PARTITION BY resource_id, timestamp ORDER BY recorded_at DESC, message_id DESC) = 1),
starts AS (
  SELECT * FROM rows
  WINDOW w AS (PARTITION BY resource_id ORDER BY timestamp)
  QUALIFY row_number() OVER w = 1 OR hostname IS DISTINCT FROM lag(hostname) OVER w OR flavor IS DISTINCT FROM lag(flavor) OVER w
       OR state IS DISTINCT FROM lag(state) OVER w)
SELECT resource_id, hostname, flavor, state, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY resource_id ORDER BY timestamp) AS valid_to
FROM starts

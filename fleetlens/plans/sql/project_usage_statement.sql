-- project_usage_statement: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH info AS (
  SELECT resource_id, project, user_name, hostname FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_id
                                 ORDER BY project NULLS FIRST, user_name NULLS FIRST, hostname NULLS FIRST) AS rn
    FROM vm_info) AS v WHERE rn = 1),
readings AS (
  SELECT DISTINCT resource_id, counter_name, timestamp, counter_volume, message_id FROM meter_samples
  WHERE counter_name IN ('cpu', 'network.incoming.bytes', 'network.outgoing.bytes') AND resource_id IS NOT NULL AND counter_volume IS NOT NULL),
pairs AS (
  SELECT *, lag(counter_volume) OVER (PARTITION BY resource_id, counter_name ORDER BY timestamp, counter_volume) AS before FROM readings),
usage AS (
  SELECT resource_id, counter_name, CAST(timestamp AS DATE) AS day,
         CASE WHEN counter_volume < before THEN counter_volume ELSE counter_volume - before END AS added
  FROM pairs WHERE before IS NOT NULL)
SELECT i.project, u.day, count(DISTINCT u.resource_id) AS vm_count,
       coalesce(sum(added) FILTER (WHERE counter_name = 'cpu'), 0) / 3.6e12 AS cpu_hours,
       coalesce(sum(added) FILTER (WHERE counter_name = 'network.incoming.bytes'), 0) AS incoming_bytes,
       coalesce(sum(added) FILTER (WHERE counter_name = 'network.outgoing.bytes'), 0) AS outgoing_bytes
FROM usage AS u LEFT JOIN info AS i USING (resource_id) GROUP BY 1, 2

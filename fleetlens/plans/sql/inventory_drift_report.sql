-- inventory_drift_report: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH info AS (
  SELECT resource_id, project, user_name, hostname FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_id
                                 ORDER BY project NULLS FIRST, user_name NULLS FIRST, hostname NULLS FIRST) AS rn
    FROM vm_info) AS v WHERE rn = 1),
rows AS (
  SELECT *, CASE WHEN json_valid(resource_metadata) AND json_type(resource_metadata) = 'OBJECT'
                      AND json_type(resource_metadata, '$.instance_host') = 'VARCHAR'
                 THEN json_extract_string(resource_metadata, '$.instance_host') END AS host
  FROM meter_samples WHERE resource_id IS NOT NULL),
reported AS (
  SELECT resource_id, attribute, value, row_number() OVER (PARTITION BY resource_id, attribute
                                                           ORDER BY timestamp DESC, recorded_at DESC, message_id DESC) AS rn
  FROM (SELECT resource_id, timestamp, recorded_at, message_id, 'project' AS attribute, project_id AS value FROM rows
        UNION ALL SELECT resource_id, timestamp, recorded_at, message_id, 'user_name', user_id FROM rows
        UNION ALL SELECT resource_id, timestamp, recorded_at, message_id, 'hostname', host FROM rows) AS r WHERE value IS NOT NULL),
both_sides AS (
  SELECT r.resource_id, r.attribute, r.value AS reported,
         CASE r.attribute WHEN 'project' THEN i.project WHEN 'user_name' THEN i.user_name ELSE i.hostname END AS recorded
  FROM reported AS r LEFT JOIN info AS i USING (resource_id) WHERE rn = 1)
SELECT resource_id, attribute, reported, recorded FROM both_sides WHERE reported IS DISTINCT FROM recorded

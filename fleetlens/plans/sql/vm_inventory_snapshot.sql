-- vm_inventory_snapshot: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH info AS (
  SELECT resource_id, project, user_name, hostname FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_id
                                 ORDER BY project NULLS FIRST, user_name NULLS FIRST, hostname NULLS FIRST) AS rn
    FROM vm_info) AS v WHERE rn = 1), ids AS (SELECT DISTINCT resource_id, id FROM vm_ids)
SELECT i.resource_id, i.id, f.project, f.user_name, f.hostname,
       (SELECT count(DISTINCT lower(m.mac)) FROM vm_macs AS m WHERE m.resource_id = i.resource_id) AS mac_count
FROM ids AS i LEFT JOIN info AS f USING (resource_id)

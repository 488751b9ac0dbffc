-- resolve_targets: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH ids AS (SELECT DISTINCT resource_id, id FROM vm_ids)
SELECT t.target_vm, i.id AS target_id
FROM (SELECT DISTINCT resource_id AS target_vm FROM vm_info) AS t LEFT JOIN ids AS i ON i.resource_id = t.target_vm

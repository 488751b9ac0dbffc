-- unresolved_macs: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH macmap AS (
  SELECT DISTINCT lower(m.mac) AS mac, m.resource_id, i.id
  FROM vm_macs AS m JOIN (SELECT DISTINCT resource_id, id FROM vm_ids) AS i USING (resource_id)),
ends AS (SELECT lower(src_mac) AS mac FROM flow_samples UNION ALL SELECT lower(dst_mac) FROM flow_samples)
SELECT mac, CASE WHEN CASE WHEN regexp_full_match(mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(mac, '[:-]', '', 'g') AS BIGINT) END IS NOT NULL THEN 'outside' ELSE 'malformed' END AS kind, count(*) AS sample_count
FROM ends WHERE mac NOT IN (SELECT mac FROM macmap) GROUP BY mac

-- maintenance_impact_report: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH macmap AS (
  SELECT DISTINCT lower(m.mac) AS mac, m.resource_id, i.id
  FROM vm_macs AS m JOIN (SELECT DISTINCT resource_id, id FROM vm_ids) AS i USING (resource_id)),
pairs AS (
  SELECT lower(src_mac) AS src_mac, lower(dst_mac) AS dst_mac,
         avg(coalesce(bandwidth, 0)) AS bandwidth, count(*) AS sample_count
  FROM flow_samples WHERE timestamp BETWEEN TIMESTAMP '2026-05-04 22:15:00' AND TIMESTAMP '2026-05-05 00:15:00' GROUP BY 1, 2),
edges AS (
  SELECT src, dst, sum(bandwidth) AS bandwidth FROM (
    SELECT coalesce(s.id, -1 - CASE WHEN regexp_full_match(p.src_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(p.src_mac, '[:-]', '', 'g') AS BIGINT) END) AS src,
           coalesce(d.id, -1 - CASE WHEN regexp_full_match(p.dst_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(p.dst_mac, '[:-]', '', 'g') AS BIGINT) END) AS dst, p.bandwidth
    FROM pairs AS p LEFT JOIN macmap AS s ON s.mac = p.src_mac LEFT JOIN macmap AS d ON d.mac = p.dst_mac) AS r
  WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1, 2),
info AS (
  SELECT resource_id, project, user_name, hostname FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_id
                                 ORDER BY project NULLS FIRST, user_name NULLS FIRST, hostname NULLS FIRST) AS rn
    FROM vm_info) AS v WHERE rn = 1),
vms AS (SELECT DISTINCT resource_id, id FROM vm_ids),
seen AS (
  SELECT switch_id, lower(src_mac) AS src_mac, lower(dst_mac) AS dst_mac FROM flow_samples
  WHERE timestamp BETWEEN TIMESTAMP '2026-05-04 22:15:00' AND TIMESTAMP '2026-05-05 00:15:00'),
dependents AS (
  SELECT 'host' AS device_type, lower(trim(i.hostname)) AS device, v.resource_id, v.id
  FROM vms AS v JOIN info AS i USING (resource_id) WHERE i.hostname IS NOT NULL
  UNION SELECT 'switch', s.switch_id, m.resource_id, m.id FROM seen AS s JOIN macmap AS m ON m.mac IN (s.src_mac, s.dst_mac)),
links AS (SELECT src AS id, dst AS peer FROM edges UNION SELECT dst, src FROM edges),
peers AS (
  SELECT DISTINCT d.device_type, d.device, p.resource_id
  FROM dependents AS d JOIN links AS l USING (id) JOIN vms AS p ON p.id = l.peer
  WHERE (d.device_type, d.device, p.resource_id) NOT IN (SELECT (device_type, device, resource_id) FROM dependents))
SELECT d.device_type, d.device, count(*) AS vm_count, count(DISTINCT i.project) AS project_count,
       (SELECT count(*) FROM peers AS p WHERE p.device_type = d.device_type AND p.device = d.device) AS peer_count
FROM dependents AS d LEFT JOIN info AS i USING (resource_id) GROUP BY 1, 2

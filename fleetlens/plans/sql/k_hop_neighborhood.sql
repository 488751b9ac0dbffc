-- k_hop_neighborhood: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH RECURSIVE macmap AS (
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
ids AS (SELECT DISTINCT resource_id, id FROM vm_ids),
target AS (
  SELECT i.resource_id AS target_vm, i.id AS target_id FROM ids AS i
  WHERE i.resource_id = (SELECT resource_id FROM meter_samples WHERE resource_id IS NOT NULL
                         GROUP BY 1 ORDER BY count(*) DESC, resource_id LIMIT 1)),
adj AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
walk(target_vm, id, hops) AS (
  SELECT target_vm, target_id, 0 FROM target
  UNION SELECT w.target_vm, adj.b, w.hops + 1 FROM walk AS w JOIN adj ON adj.a = w.id WHERE w.hops < 3)
SELECT target_vm, id, CAST(min(hops) AS INT) AS hops FROM walk GROUP BY 1, 2

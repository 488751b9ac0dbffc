-- neighborhood_links: DuckDB statement of what the job returns with its default parameters.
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
ids AS (SELECT DISTINCT resource_id, id FROM vm_ids),
cpu2 AS (
  SELECT resource_id, avg(coalesce(counter_volume, 0)) AS cpu_utilization FROM meter_samples
  WHERE counter_name = 'cpu_util' AND resource_id IS NOT NULL AND timestamp BETWEEN TIMESTAMP '2026-05-04 22:15:00' AND TIMESTAMP '2026-05-05 00:15:00'
  GROUP BY 1),
vertices AS (
  SELECT i.id, c.resource_id, c.cpu_utilization, f.project, f.user_name, f.hostname
  FROM cpu2 AS c JOIN info AS f USING (resource_id) JOIN ids AS i USING (resource_id)),
rt AS (
  SELECT t.target_vm, i.id AS target_id
  FROM (SELECT DISTINCT resource_id AS target_vm FROM vm_ids) AS t JOIN (SELECT DISTINCT resource_id, id FROM vm_ids) AS i
    ON i.resource_id = t.target_vm),
hop AS (
  SELECT DISTINCT rt.target_vm, e.dst AS id FROM rt JOIN edges AS e ON e.src = rt.target_id
  UNION SELECT DISTINCT rt.target_vm, e.src AS id FROM rt JOIN edges AS e ON e.dst = rt.target_id),
members AS (SELECT target_vm, target_id AS id FROM rt UNION SELECT target_vm, id FROM hop),
kept AS (SELECT m.target_vm, m.id FROM members AS m WHERE m.id IN (SELECT id FROM vertices))
SELECT a.target_vm, e.src AS source, e.dst AS target, e.bandwidth
FROM edges AS e JOIN kept AS a ON a.id = e.src JOIN kept AS b ON b.id = e.dst AND b.target_vm = a.target_vm

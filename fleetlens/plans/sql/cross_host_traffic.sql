-- cross_host_traffic: DuckDB statement of what the job returns with its default parameters.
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
attr AS (SELECT i.id, f.hostname AS v FROM ids AS i JOIN info AS f USING (resource_id))
SELECT s.v AS src_host, d.v AS dst_host, count(*) AS edge_count, sum(e.bandwidth) AS total_bandwidth
FROM edges AS e LEFT JOIN attr AS s ON s.id = e.src LEFT JOIN attr AS d ON d.id = e.dst
GROUP BY 1, 2

-- graph_change_between_windows: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH macmap AS (
  SELECT DISTINCT lower(m.mac) AS mac, m.resource_id, i.id
  FROM vm_macs AS m JOIN (SELECT DISTINCT resource_id, id FROM vm_ids) AS i USING (resource_id)),
pb AS (
  SELECT lower(src_mac) AS src_mac, lower(dst_mac) AS dst_mac,
         avg(coalesce(bandwidth, 0)) AS bandwidth, count(*) AS sample_count
  FROM flow_samples WHERE timestamp BETWEEN TIMESTAMP '2026-05-04 10:00:00' AND TIMESTAMP '2026-05-04 12:00:00' GROUP BY 1, 2),
pa AS (
  SELECT lower(src_mac) AS src_mac, lower(dst_mac) AS dst_mac,
         avg(coalesce(bandwidth, 0)) AS bandwidth, count(*) AS sample_count
  FROM flow_samples WHERE timestamp BETWEEN TIMESTAMP '2026-05-04 22:15:00' AND TIMESTAMP '2026-05-05 00:15:00' GROUP BY 1, 2),
eb AS (
  SELECT src, dst, sum(bandwidth) AS bandwidth FROM (
    SELECT coalesce(s.id, -1 - CASE WHEN regexp_full_match(p.src_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(p.src_mac, '[:-]', '', 'g') AS BIGINT) END) AS src,
           coalesce(d.id, -1 - CASE WHEN regexp_full_match(p.dst_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(p.dst_mac, '[:-]', '', 'g') AS BIGINT) END) AS dst, p.bandwidth
    FROM pb AS p LEFT JOIN macmap AS s ON s.mac = p.src_mac LEFT JOIN macmap AS d ON d.mac = p.dst_mac) AS r
  WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1, 2),
ea AS (
  SELECT src, dst, sum(bandwidth) AS bandwidth FROM (
    SELECT coalesce(s.id, -1 - CASE WHEN regexp_full_match(p.src_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(p.src_mac, '[:-]', '', 'g') AS BIGINT) END) AS src,
           coalesce(d.id, -1 - CASE WHEN regexp_full_match(p.dst_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(p.dst_mac, '[:-]', '', 'g') AS BIGINT) END) AS dst, p.bandwidth
    FROM pa AS p LEFT JOIN macmap AS s ON s.mac = p.src_mac LEFT JOIN macmap AS d ON d.mac = p.dst_mac) AS r
  WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(b.src, a.src) AS src, coalesce(b.dst, a.dst) AS dst, b.bandwidth AS bandwidth_before,
       a.bandwidth AS bandwidth_after,
       CASE WHEN b.src IS NULL THEN 'added' WHEN a.src IS NULL THEN 'removed' ELSE 'kept' END AS change
FROM eb AS b FULL OUTER JOIN ea AS a ON a.src = b.src AND a.dst = b.dst

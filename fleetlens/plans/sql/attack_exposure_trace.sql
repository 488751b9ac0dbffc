-- attack_exposure_trace: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH RECURSIVE macmap AS (
  SELECT DISTINCT lower(m.mac) AS mac, m.resource_id, i.id
  FROM vm_macs AS m JOIN (SELECT DISTINCT resource_id, id FROM vm_ids) AS i USING (resource_id)),
signatures AS (
  SELECT DISTINCT p.packet_id, r.sid, p.dst_mac, p.ts FROM port_packets AS p JOIN content_rules AS r
    ON p.protocol = r.protocol AND (r.dst_port IS NULL OR p.dst_port = r.dst_port)
    AND CASE WHEN r.nocase THEN contains(translate(p.payload, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                         translate(r.content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
             ELSE contains(p.payload, r.content) END),
hits AS (SELECT m.resource_id, min(s.ts) AS first_hit FROM signatures AS s JOIN macmap AS m ON m.mac = lower(s.dst_mac) GROUP BY 1),
links AS (
  SELECT DISTINCT s.resource_id AS src, d.resource_id AS dst, f.timestamp AS since FROM flow_samples AS f
  JOIN macmap AS s ON s.mac = lower(f.src_mac) JOIN macmap AS d ON d.mac = lower(f.dst_mac)),
exposed AS (
  SELECT resource_id, first_hit AS since FROM hits
  UNION SELECT l.dst, l.since FROM exposed AS e JOIN links AS l ON l.src = e.resource_id AND l.since >= e.since)
SELECT resource_id, min(since) AS exposed_at, any_value(first_hit) AS first_hit
FROM exposed LEFT JOIN hits USING (resource_id) GROUP BY 1

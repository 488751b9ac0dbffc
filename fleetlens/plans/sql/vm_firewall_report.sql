-- vm_firewall_report: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH syn AS (SELECT DISTINCT packet_id, ts, src_ip, dst_ip, dst_mac FROM port_packets WHERE protocol = 'tcp' AND tcp_flags = 2),
syn_alerts AS (
  SELECT packet_id, ts, src_ip, dst_ip, dst_mac, 5000000 AS sid, 'drop' AS action FROM (
    SELECT *, lag(ts, 10) OVER (PARTITION BY src_ip ORDER BY ts, packet_id) AS earlier FROM syn) AS s
  WHERE earlier IS NOT NULL AND date_diff('microsecond', earlier, ts) < 2000000),
hg AS (SELECT DISTINCT host_ip, group_name FROM host_groups),
rules AS (
  SELECT g.*, CASE WHEN regexp_full_match(split_part(g.remote_cidr, '/', 1), '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(split_part(g.remote_cidr, '/', 1), '.'), lambda x: CAST(x AS INT) <= 255)) THEN (CAST(string_split(split_part(g.remote_cidr, '/', 1), '.')[1] AS BIGINT) * 16777216 + CAST(string_split(split_part(g.remote_cidr, '/', 1), '.')[2] AS BIGINT) * 65536 + CAST(string_split(split_part(g.remote_cidr, '/', 1), '.')[3] AS BIGINT) * 256 + CAST(string_split(split_part(g.remote_cidr, '/', 1), '.')[4] AS BIGINT)) END AS net,
         CAST(split_part(g.remote_cidr, '/', 2) AS INT) AS prefix
  FROM group_rules AS g),
pk AS (SELECT DISTINCT packet_id, dst_ip, src_ip, protocol, dst_port, dst_mac FROM port_packets),
allowed AS (
  SELECT DISTINCT pk.packet_id FROM pk
  JOIN hg ON hg.host_ip = pk.dst_ip JOIN rules AS r ON r.group_name = hg.group_name
  WHERE r.protocol = pk.protocol
    AND ((r.port_min IS NULL AND r.port_max IS NULL) OR (pk.dst_port IS NOT NULL AND pk.dst_port BETWEEN r.port_min AND r.port_max))
    AND (r.remote_cidr IS NULL OR (CASE WHEN regexp_full_match(pk.src_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(pk.src_ip, '.'), lambda x: CAST(x AS INT) <= 255)) THEN (CAST(string_split(pk.src_ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(pk.src_ip, '.')[2] AS BIGINT) * 65536 + CAST(string_split(pk.src_ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(pk.src_ip, '.')[4] AS BIGINT)) END IS NOT NULL AND r.net IS NOT NULL
         AND CASE WHEN regexp_full_match(pk.src_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(pk.src_ip, '.'), lambda x: CAST(x AS INT) <= 255)) THEN (CAST(string_split(pk.src_ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(pk.src_ip, '.')[2] AS BIGINT) * 65536 + CAST(string_split(pk.src_ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(pk.src_ip, '.')[4] AS BIGINT)) END // CAST(pow(2, 32 - r.prefix) AS BIGINT) = r.net // CAST(pow(2, 32 - r.prefix) AS BIGINT)))),
audit AS (
  SELECT pk.*, CASE WHEN NOT EXISTS (SELECT 1 FROM hg WHERE hg.host_ip = pk.dst_ip) THEN 'unbound'
                    WHEN pk.packet_id IN (SELECT packet_id FROM allowed) THEN 'allowed' ELSE 'unmatched' END AS status
  FROM pk),
macmap AS (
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
degrees AS (
SELECT id, count(*) FILTER (WHERE o = 1) AS out_degree, count(*) FILTER (WHERE o = 0) AS in_degree,
       coalesce(sum(bandwidth) FILTER (WHERE o = 1), 0) AS out_bandwidth,
       coalesce(sum(bandwidth) FILTER (WHERE o = 0), 0) AS in_bandwidth
FROM (SELECT src AS id, 1 AS o, bandwidth FROM edges UNION ALL SELECT dst, 0, bandwidth FROM edges) AS d
GROUP BY id),
signatures AS (
  SELECT DISTINCT p.packet_id, r.sid, p.dst_mac FROM port_packets AS p JOIN content_rules AS r
    ON p.protocol = r.protocol AND (r.dst_port IS NULL OR p.dst_port = r.dst_port)
    AND CASE WHEN r.nocase THEN contains(translate(p.payload, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                         translate(r.content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
             ELSE contains(p.payload, r.content) END),
owners AS (SELECT DISTINCT lower(mac) AS mac, resource_id FROM vm_macs),
found AS (
  SELECT o.resource_id, kind FROM (SELECT lower(dst_mac) AS mac, 'flood' AS kind FROM syn_alerts
    UNION ALL SELECT lower(dst_mac), 'content' FROM signatures
    UNION ALL SELECT lower(dst_mac), 'unmatched' FROM audit WHERE status = 'unmatched') AS k JOIN owners AS o USING (mac)),
vms AS (SELECT DISTINCT resource_id, id FROM vm_ids)
SELECT v.resource_id, v.id, (SELECT count(*) FROM found AS f WHERE f.resource_id = v.resource_id AND kind = 'flood') AS flood_alerts,
       (SELECT count(*) FROM found AS f WHERE f.resource_id = v.resource_id AND kind = 'content') AS content_alerts,
       (SELECT count(*) FROM found AS f WHERE f.resource_id = v.resource_id AND kind = 'unmatched') AS unmatched_packets,
       coalesce(d.out_degree, 0) AS out_degree, coalesce(d.in_degree, 0) AS in_degree
FROM vms AS v LEFT JOIN degrees AS d USING (id)

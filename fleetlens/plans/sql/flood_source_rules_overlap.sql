-- flood_source_rules_overlap: DuckDB statement of what the job returns with its default parameters.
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
counts AS (
  SELECT a.src_ip, count(*) AS alert_count FROM syn_alerts AS a JOIN audit AS u USING (packet_id) WHERE u.status = 'unmatched' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, src_ip) AS INTEGER) AS rank, src_ip, alert_count FROM counts

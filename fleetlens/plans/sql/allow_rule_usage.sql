-- allow_rule_usage: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH hg AS (SELECT DISTINCT host_ip, group_name FROM host_groups),
rules AS (
  SELECT g.*, CASE WHEN regexp_full_match(split_part(g.remote_cidr, '/', 1), '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(split_part(g.remote_cidr, '/', 1), '.'), lambda x: CAST(x AS INT) <= 255)) THEN (CAST(string_split(split_part(g.remote_cidr, '/', 1), '.')[1] AS BIGINT) * 16777216 + CAST(string_split(split_part(g.remote_cidr, '/', 1), '.')[2] AS BIGINT) * 65536 + CAST(string_split(split_part(g.remote_cidr, '/', 1), '.')[3] AS BIGINT) * 256 + CAST(string_split(split_part(g.remote_cidr, '/', 1), '.')[4] AS BIGINT)) END AS net,
         CAST(split_part(g.remote_cidr, '/', 2) AS INT) AS prefix
  FROM group_rules AS g),
pk AS (SELECT DISTINCT packet_id, ts, dst_ip, src_ip, protocol, dst_port FROM packets),
used AS (
  SELECT DISTINCT r.group_name, r.protocol, r.port_min, r.port_max, r.remote_cidr, pk.packet_id, pk.ts FROM pk
  JOIN hg ON hg.host_ip = pk.dst_ip JOIN rules AS r ON r.group_name = hg.group_name
  WHERE r.protocol = pk.protocol
    AND ((r.port_min IS NULL AND r.port_max IS NULL) OR (pk.dst_port IS NOT NULL AND pk.dst_port BETWEEN r.port_min AND r.port_max))
    AND (r.remote_cidr IS NULL OR (CASE WHEN regexp_full_match(pk.src_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(pk.src_ip, '.'), lambda x: CAST(x AS INT) <= 255)) THEN (CAST(string_split(pk.src_ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(pk.src_ip, '.')[2] AS BIGINT) * 65536 + CAST(string_split(pk.src_ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(pk.src_ip, '.')[4] AS BIGINT)) END IS NOT NULL AND r.net IS NOT NULL
         AND CASE WHEN regexp_full_match(pk.src_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(pk.src_ip, '.'), lambda x: CAST(x AS INT) <= 255)) THEN (CAST(string_split(pk.src_ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(pk.src_ip, '.')[2] AS BIGINT) * 65536 + CAST(string_split(pk.src_ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(pk.src_ip, '.')[4] AS BIGINT)) END // CAST(pow(2, 32 - r.prefix) AS BIGINT) = r.net // CAST(pow(2, 32 - r.prefix) AS BIGINT))))
SELECT g.group_name, g.protocol, g.port_min, g.port_max, g.remote_cidr, count(u.packet_id) AS packet_count, max(u.ts) AS last_used
FROM group_rules AS g LEFT JOIN used AS u ON u.group_name = g.group_name AND u.protocol = g.protocol
  AND u.port_min IS NOT DISTINCT FROM g.port_min AND u.port_max IS NOT DISTINCT FROM g.port_max
  AND u.remote_cidr IS NOT DISTINCT FROM g.remote_cidr
GROUP BY ALL

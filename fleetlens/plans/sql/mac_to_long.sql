-- mac_to_long: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT mac, CASE WHEN regexp_full_match(mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(mac, '[:-]', '', 'g') AS BIGINT) END AS mac_value FROM (
  SELECT src_mac AS mac FROM flow_samples UNION SELECT dst_mac FROM flow_samples) AS m

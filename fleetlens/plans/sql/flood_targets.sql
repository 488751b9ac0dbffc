-- flood_targets: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH syn AS (SELECT DISTINCT packet_id, ts, src_ip, dst_ip FROM packets WHERE protocol = 'tcp' AND tcp_flags = 2),
syn_alerts AS (
  SELECT packet_id, ts, src_ip, dst_ip, 5000000 AS sid, 'drop' AS action FROM (
    SELECT *, lag(ts, 10) OVER (PARTITION BY src_ip ORDER BY ts, packet_id) AS earlier FROM syn) AS s
  WHERE earlier IS NOT NULL AND date_diff('microsecond', earlier, ts) < 2000000)
SELECT dst_ip, count(*) AS alert_count, count(DISTINCT src_ip) AS distinct_sources, min(ts) AS first_alert,
       max(ts) AS last_alert
FROM syn_alerts GROUP BY dst_ip

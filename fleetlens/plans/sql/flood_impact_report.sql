-- flood_impact_report: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH syn AS (SELECT DISTINCT packet_id, ts, src_ip, dst_ip, dst_mac FROM port_packets WHERE protocol = 'tcp' AND tcp_flags = 2),
syn_alerts AS (
  SELECT packet_id, ts, src_ip, dst_ip, dst_mac, 5000000 AS sid, 'drop' AS action FROM (
    SELECT *, lag(ts, 10) OVER (PARTITION BY src_ip ORDER BY ts, packet_id) AS earlier FROM syn) AS s
  WHERE earlier IS NOT NULL AND date_diff('microsecond', earlier, ts) < 2000000),
macmap AS (
  SELECT DISTINCT lower(m.mac) AS mac, m.resource_id, i.id
  FROM vm_macs AS m JOIN (SELECT DISTINCT resource_id, id FROM vm_ids) AS i USING (resource_id)),
hits AS (
  SELECT m.resource_id, a.ts, a.packet_id, a.src_ip,
         lag(a.ts) OVER (PARTITION BY m.resource_id ORDER BY a.ts, a.packet_id) AS before
  FROM syn_alerts AS a JOIN macmap AS m ON m.mac = lower(a.dst_mac)),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 60 SECOND THEN 1 ELSE 0 END)
              OVER (PARTITION BY resource_id ORDER BY ts, packet_id) AS attack FROM hits),
attacks AS (
  SELECT resource_id, min(ts) AS attack_start, max(ts) AS attack_end, count(*) AS alert_count, count(DISTINCT src_ip) AS source_count
  FROM numbered GROUP BY resource_id, attack),
cpu AS (SELECT resource_id, timestamp, coalesce(counter_volume, 0) AS load FROM meter_samples WHERE counter_name = 'cpu_util')
SELECT *, (SELECT avg(load) FROM cpu AS c WHERE c.resource_id = a.resource_id AND timestamp BETWEEN attack_start - INTERVAL 1 HOUR AND attack_start) AS cpu_before,
       (SELECT avg(load) FROM cpu AS c WHERE c.resource_id = a.resource_id AND timestamp BETWEEN attack_start AND attack_start + INTERVAL 1 HOUR) AS cpu_after
FROM attacks AS a

-- content_alerts: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH content_alerts AS (
  SELECT DISTINCT p.packet_id, p.ts, p.src_ip, p.dst_ip, r.sid, r.action
  FROM packets AS p JOIN content_rules AS r
    ON p.protocol = r.protocol AND (r.dst_port IS NULL OR p.dst_port = r.dst_port) AND p.payload IS NOT NULL
   AND CASE WHEN r.nocase THEN contains(translate(p.payload, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), translate(r.content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
            ELSE contains(p.payload, r.content) END)
SELECT packet_id, ts, src_ip, sid, action FROM content_alerts

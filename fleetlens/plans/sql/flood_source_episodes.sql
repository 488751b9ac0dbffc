-- flood_source_episodes: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH syn AS (SELECT DISTINCT packet_id, ts, src_ip, dst_ip FROM packets WHERE protocol = 'tcp' AND tcp_flags = 2),
syn_alerts AS (
  SELECT packet_id, ts, src_ip, dst_ip, 5000000 AS sid, 'drop' AS action FROM (
    SELECT *, lag(ts, 10) OVER (PARTITION BY src_ip ORDER BY ts, packet_id) AS earlier FROM syn) AS s
  WHERE earlier IS NOT NULL AND date_diff('microsecond', earlier, ts) < 2000000),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR date_diff('microsecond', lag(ts) OVER w, ts) > 60000000
                 THEN 1 ELSE 0 END AS is_start
  FROM syn_alerts WINDOW w AS (PARTITION BY src_ip ORDER BY ts, packet_id)),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY src_ip ORDER BY ts, packet_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM marked)
SELECT src_ip, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS alert_count
FROM numbered GROUP BY src_ip, episode

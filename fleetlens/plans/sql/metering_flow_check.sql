-- metering_flow_check: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH macmap AS (
  SELECT DISTINCT lower(m.mac) AS mac, m.resource_id, i.id
  FROM vm_macs AS m JOIN (SELECT DISTINCT resource_id, id FROM vm_ids) AS i USING (resource_id)),
hp AS (
  SELECT date_trunc('hour', timestamp) AS hour_start, lower(src_mac) AS src_mac, lower(dst_mac) AS dst_mac,
         avg(coalesce(bandwidth, 0)) AS bandwidth
  FROM flow_samples GROUP BY 1, 2, 3),
hourly AS (
SELECT hour_start, src, dst, sum(bandwidth) AS bandwidth FROM (
  SELECT p.hour_start, coalesce(s.id, -1 - CASE WHEN regexp_full_match(p.src_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(p.src_mac, '[:-]', '', 'g') AS BIGINT) END) AS src,
         coalesce(d.id, -1 - CASE WHEN regexp_full_match(p.dst_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN CAST('0x' || regexp_replace(p.dst_mac, '[:-]', '', 'g') AS BIGINT) END) AS dst, p.bandwidth
  FROM hp AS p LEFT JOIN macmap AS s ON s.mac = p.src_mac LEFT JOIN macmap AS d ON d.mac = p.dst_mac) AS r
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1, 2, 3),
rows AS (
  SELECT DISTINCT resource_id, counter_name, timestamp, message_id, counter_volume FROM meter_samples
  WHERE counter_type = 'cumulative' AND resource_id IS NOT NULL AND counter_volume IS NOT NULL),
pairs AS (
  SELECT *, lag(timestamp) OVER w AS prev_ts, lag(counter_volume) OVER w AS prev_vol FROM rows
  WINDOW w AS (PARTITION BY resource_id, counter_name ORDER BY timestamp, message_id)),
rates AS (
SELECT resource_id, counter_name, prev_ts AS interval_start, timestamp AS interval_end,
       (counter_volume - prev_vol) / (date_diff('microsecond', prev_ts, timestamp) / 1e6) AS rate
FROM pairs WHERE prev_ts IS NOT NULL AND prev_ts <> timestamp AND counter_volume >= prev_vol),
hours AS (SELECT DISTINCT date_trunc('hour', timestamp) AS hour_start FROM meter_samples
          UNION SELECT date_trunc('hour', timestamp) + INTERVAL 1 HOUR FROM meter_samples
          UNION SELECT unnest(generate_series(TIMESTAMP '2026-05-03', TIMESTAMP '2026-05-07', INTERVAL 1 HOUR))),
shares AS (
  SELECT resource_id, hour_start, CASE counter_name WHEN 'network.incoming.bytes' THEN 'incoming' ELSE 'outgoing' END AS direction, rate,
         date_diff('microsecond', greatest(interval_start, hour_start), least(interval_end, hour_start + INTERVAL 1 HOUR)) AS shared
  FROM rates JOIN hours ON interval_start < hour_start + INTERVAL 1 HOUR AND interval_end > hour_start
  WHERE counter_name IN ('network.incoming.bytes', 'network.outgoing.bytes')),
metered AS (SELECT resource_id, hour_start, direction, sum(rate * shared) / sum(shared) AS metered_rate FROM shares GROUP BY ALL),
measured AS (
  SELECT i.resource_id, e.hour_start, e.direction, sum(e.bandwidth) AS measured_rate
  FROM (SELECT hour_start, dst AS id, 'incoming' AS direction, bandwidth FROM hourly
        UNION ALL SELECT hour_start, src, 'outgoing', bandwidth FROM hourly) AS e
  JOIN (SELECT DISTINCT resource_id, id FROM vm_ids) AS i USING (id) GROUP BY ALL)
SELECT resource_id, hour_start, direction, metered_rate, measured_rate
FROM metered FULL JOIN measured USING (resource_id, hour_start, direction)

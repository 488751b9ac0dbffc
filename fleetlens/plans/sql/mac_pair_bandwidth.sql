-- mac_pair_bandwidth: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH pairs AS (
  SELECT lower(src_mac) AS src_mac, lower(dst_mac) AS dst_mac,
         avg(coalesce(bandwidth, 0)) AS bandwidth, count(*) AS sample_count
  FROM flow_samples WHERE timestamp BETWEEN TIMESTAMP '2026-05-04 22:15:00' AND TIMESTAMP '2026-05-05 00:15:00' GROUP BY 1, 2)
SELECT * FROM pairs

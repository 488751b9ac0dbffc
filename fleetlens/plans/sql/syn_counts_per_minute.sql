-- syn_counts_per_minute: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT src_ip, date_trunc('minute', ts) AS minute_start, count(DISTINCT packet_id) AS syn_count
FROM packets WHERE protocol = 'tcp' AND tcp_flags = 2 GROUP BY 1, 2

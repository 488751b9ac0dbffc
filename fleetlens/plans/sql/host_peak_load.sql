-- host_peak_load: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
WITH info AS (
  SELECT resource_id, project, user_name, hostname FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_id
                                 ORDER BY project NULLS FIRST, user_name NULLS FIRST, hostname NULLS FIRST) AS rn
    FROM vm_info) AS v WHERE rn = 1),
read AS (
  SELECT resource_id, timestamp, counter_volume FROM meter_samples
  WHERE counter_name = 'cpu_util' AND resource_id IS NOT NULL AND counter_volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY resource_id, timestamp ORDER BY recorded_at DESC, message_id DESC) = 1),
held AS (
  SELECT lower(trim(i.hostname)) AS hostname, r.timestamp, r.counter_volume,
         lead(r.timestamp) OVER (PARTITION BY r.resource_id ORDER BY r.timestamp) AS next
  FROM read AS r JOIN info AS i USING (resource_id) WHERE i.hostname IS NOT NULL),
moments AS (SELECT DISTINCT hostname, timestamp AS at FROM held),
loads AS (
  SELECT m.hostname, m.at, sum(h.counter_volume) AS load, count(*) AS vm_count
  FROM moments AS m JOIN held AS h ON h.hostname = m.hostname AND h.timestamp <= m.at AND m.at <= h.timestamp + INTERVAL 1 HOUR
                                  AND (h.next IS NULL OR h.next > m.at)
  GROUP BY ALL),
peaks AS (SELECT hostname, max(load) AS peak_cpu FROM loads GROUP BY 1)
SELECT hostname, p.peak_cpu, min(l.at) AS peak_at, arg_min(l.vm_count, l.at) AS vm_count
FROM loads AS l JOIN peaks AS p USING (hostname) WHERE l.load >= p.peak_cpu - abs(p.peak_cpu) * 1e-9 GROUP BY ALL

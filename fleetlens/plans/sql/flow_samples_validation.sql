-- flow_samples_validation: DuckDB statement of what the job returns with its default parameters.
-- Tables are read from views named after them.
SELECT lower(src_mac) AS src_mac, lower(dst_mac) AS dst_mac, bandwidth, timestamp, switch_id,
       CASE WHEN NOT regexp_full_match(src_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN 'malformed_src_mac'
            WHEN NOT regexp_full_match(dst_mac, '[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}') THEN 'malformed_dst_mac' END AS problem
FROM flow_samples

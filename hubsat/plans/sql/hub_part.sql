SELECT md5(CAST(p_partkey AS VARCHAR)) AS part_hk, p_partkey AS part_nk,
       min(snapshot_ts) AS load_ts, min(snapshot_ts) AS first_seen_ts
FROM part_snapshots WHERE p_partkey IS NOT NULL GROUP BY p_partkey

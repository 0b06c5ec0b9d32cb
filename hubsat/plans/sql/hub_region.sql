SELECT md5(CAST(r_regionkey AS VARCHAR)) AS region_hk, r_regionkey AS region_nk,
       min(snapshot_ts) AS load_ts, min(snapshot_ts) AS first_seen_ts
FROM region_snapshots WHERE r_regionkey IS NOT NULL GROUP BY r_regionkey

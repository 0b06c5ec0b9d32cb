SELECT md5(CAST(n_nationkey AS VARCHAR)) AS nation_hk, n_nationkey AS nation_nk,
       min(snapshot_ts) AS load_ts, min(snapshot_ts) AS first_seen_ts
FROM nation_snapshots WHERE n_nationkey IS NOT NULL GROUP BY n_nationkey

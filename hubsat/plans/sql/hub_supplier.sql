SELECT md5(CAST(s_suppkey AS VARCHAR)) AS supplier_hk, s_suppkey AS supplier_nk,
       min(snapshot_ts) AS load_ts, min(snapshot_ts) AS first_seen_ts
FROM supplier_snapshots WHERE s_suppkey IS NOT NULL GROUP BY s_suppkey

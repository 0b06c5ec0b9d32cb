SELECT md5(CAST(c_custkey AS VARCHAR)) AS customer_hk, c_custkey AS customer_nk,
       min(snapshot_ts) AS load_ts, min(snapshot_ts) AS first_seen_ts
FROM customer_snapshots
WHERE c_custkey IS NOT NULL
GROUP BY c_custkey

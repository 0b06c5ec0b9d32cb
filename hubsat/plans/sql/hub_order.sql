SELECT md5(CAST(o_orderkey AS VARCHAR)) AS order_hk, o_orderkey AS order_nk,
       min(snapshot_ts) AS load_ts, 'ORDER_SOURCE' AS rsrc, min(snapshot_ts) AS first_seen_ts
FROM order_snapshots
WHERE o_orderkey IS NOT NULL
GROUP BY o_orderkey

SELECT md5(md5(CAST(o_custkey AS VARCHAR)) || '||' || md5(CAST(o_orderkey AS VARCHAR))) AS link_customer_order_hk,
       md5(CAST(o_custkey AS VARCHAR)) AS customer_hk, md5(CAST(o_orderkey AS VARCHAR)) AS order_hk,
       o_custkey AS customer_nk, o_orderkey AS order_nk, min(snapshot_ts) AS load_ts,
       'ORDER_SOURCE' AS rsrc, min(snapshot_ts) AS first_seen_ts
FROM order_snapshots
WHERE o_custkey IS NOT NULL AND o_orderkey IS NOT NULL
GROUP BY o_custkey, o_orderkey

SELECT md5(md5(CAST(l_orderkey AS VARCHAR)) || '||'
           || md5(CAST(l_orderkey AS VARCHAR) || '||' || CAST(l_linenumber AS VARCHAR))) AS link_order_lineitem_hk,
       md5(CAST(l_orderkey AS VARCHAR)) AS order_hk,
       md5(CAST(l_orderkey AS VARCHAR) || '||' || CAST(l_linenumber AS VARCHAR)) AS lineitem_hk,
       l_orderkey, l_linenumber, min(snapshot_ts) AS load_ts, 'LINEITEM_SOURCE' AS rsrc,
       min(snapshot_ts) AS first_seen_ts
FROM lineitem_snapshots
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY l_orderkey, l_linenumber

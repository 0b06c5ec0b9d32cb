SELECT md5(md5(CAST(ps_partkey AS VARCHAR)) || '||' || md5(CAST(ps_suppkey AS VARCHAR))) AS link_part_supplier_hk,
       md5(CAST(ps_partkey AS VARCHAR)) AS part_hk, md5(CAST(ps_suppkey AS VARCHAR)) AS supplier_hk,
       ps_partkey AS part_nk, ps_suppkey AS supplier_nk, min(snapshot_ts) AS load_ts,
       'PARTSUPP_SOURCE' AS rsrc, min(snapshot_ts) AS first_seen_ts
FROM partsupp_snapshots
WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL
GROUP BY ps_partkey, ps_suppkey

SELECT md5(md5(CAST(n_nationkey AS VARCHAR)) || '||' || md5(CAST(n_regionkey AS VARCHAR))) AS link_nation_region_hk,
       md5(CAST(n_nationkey AS VARCHAR)) AS nation_hk, md5(CAST(n_regionkey AS VARCHAR)) AS region_hk,
       n_nationkey AS nation_nk, n_regionkey AS region_nk, min(snapshot_ts) AS load_ts,
       'NATION_SOURCE' AS rsrc, min(snapshot_ts) AS first_seen_ts
FROM nation_snapshots
WHERE n_nationkey IS NOT NULL AND n_regionkey IS NOT NULL
GROUP BY n_nationkey, n_regionkey

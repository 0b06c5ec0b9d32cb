SELECT n_nationkey, n_name, n_regionkey, n_comment, snapshot_ts AS load_ts, 'NATION_SOURCE' AS rsrc,
       CASE WHEN n_nationkey IS NOT NULL THEN md5(CAST(n_nationkey AS VARCHAR)) END AS nation_hk,
       CASE WHEN n_regionkey IS NOT NULL THEN md5(CAST(n_regionkey AS VARCHAR)) END AS region_hk,
       md5(coalesce(regexp_replace(n_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
           || coalesce(regexp_replace(n_comment, '([\\|^])', '\\\1', 'g'), '^^')) AS nation_hashdiff
FROM nation_snapshots

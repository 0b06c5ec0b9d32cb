SELECT r_regionkey, r_name, r_comment, snapshot_ts AS load_ts, 'REGION_SOURCE' AS rsrc,
       CASE WHEN r_regionkey IS NOT NULL THEN md5(CAST(r_regionkey AS VARCHAR)) END AS region_hk,
       md5(coalesce(regexp_replace(r_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
           || coalesce(regexp_replace(r_comment, '([\\|^])', '\\\1', 'g'), '^^')) AS region_hashdiff
FROM region_snapshots

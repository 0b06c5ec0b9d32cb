SELECT p_partkey, p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment,
       snapshot_ts AS load_ts, 'PART_SOURCE' AS rsrc,
       CASE WHEN p_partkey IS NOT NULL THEN md5(CAST(p_partkey AS VARCHAR)) END AS part_hk,
       md5(concat_ws('||',
           coalesce(regexp_replace(p_name, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(p_mfgr, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(p_brand, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(p_type, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(CAST(p_size AS VARCHAR), '^^'),
           coalesce(regexp_replace(p_container, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(CAST(p_retailprice AS VARCHAR), '^^'),
           coalesce(regexp_replace(p_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS part_hashdiff
FROM part_snapshots

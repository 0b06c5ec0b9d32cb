SELECT s_suppkey, s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment,
       snapshot_ts AS load_ts, 'SUPPLIER_SOURCE' AS rsrc,
       CASE WHEN s_suppkey IS NOT NULL THEN md5(CAST(s_suppkey AS VARCHAR)) END AS supplier_hk,
       md5(concat_ws('||',
           coalesce(regexp_replace(s_name, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(s_address, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(CAST(s_nationkey AS VARCHAR), '^^'),
           coalesce(regexp_replace(s_phone, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(CAST(s_acctbal AS VARCHAR), '^^'),
           coalesce(regexp_replace(s_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS supplier_hashdiff
FROM supplier_snapshots

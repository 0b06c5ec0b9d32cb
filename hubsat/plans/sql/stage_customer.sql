SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
       snapshot_ts AS load_ts, 'CUSTOMER_SOURCE' AS rsrc,
       CASE WHEN c_custkey IS NOT NULL THEN md5(CAST(c_custkey AS VARCHAR)) END AS customer_hk,
       md5(concat_ws('||',
           coalesce(regexp_replace(c_name, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(c_address, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(c_phone, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(CAST(c_acctbal AS VARCHAR), '^^'),
           coalesce(regexp_replace(c_mktsegment, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(c_comment, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(CAST(c_nationkey AS VARCHAR), '^^'))) AS customer_hashdiff
FROM customer_snapshots

WITH v AS (
    SELECT DISTINCT s_suppkey, snapshot_ts AS load_ts, s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment,
           md5(concat_ws('||',
               coalesce(regexp_replace(s_name, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(s_address, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(s_nationkey AS VARCHAR), '^^'),
               coalesce(regexp_replace(s_phone, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(s_acctbal AS VARCHAR), '^^'),
               coalesce(regexp_replace(s_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS supplier_hashdiff
    FROM supplier_snapshots WHERE s_suppkey IS NOT NULL AND s_suppkey <> -1
), o AS (
    SELECT *, lag(supplier_hashdiff) OVER (PARTITION BY s_suppkey ORDER BY load_ts, supplier_hashdiff) AS prev FROM v
)
SELECT md5(CAST(s_suppkey AS VARCHAR)) AS supplier_hk, s_suppkey, supplier_hashdiff, load_ts,
       'SUPPLIER_SOURCE' AS rsrc, s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment
FROM o WHERE prev IS NULL OR prev <> supplier_hashdiff

WITH v AS (
    SELECT DISTINCT c_custkey, snapshot_ts AS load_ts,
           md5(concat_ws('||',
               coalesce(regexp_replace(c_name, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(c_address, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(c_phone, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(c_acctbal AS VARCHAR), '^^'),
               coalesce(regexp_replace(c_mktsegment, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(c_comment, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(c_nationkey AS VARCHAR), '^^'))) AS customer_hashdiff,
           c_name, c_address, c_phone, c_acctbal, c_mktsegment, c_comment, c_nationkey
    FROM customer_snapshots
    WHERE c_custkey IS NOT NULL AND c_custkey <> -1
), o AS (
    SELECT *, lag(customer_hashdiff) OVER (PARTITION BY c_custkey ORDER BY load_ts, customer_hashdiff) AS prev
    FROM v
)
SELECT md5(CAST(c_custkey AS VARCHAR)) AS customer_hk, c_custkey, customer_hashdiff, load_ts,
       'CUSTOMER_SOURCE' AS rsrc, c_name, c_address, c_phone, c_acctbal, c_mktsegment, c_comment, c_nationkey
FROM o
WHERE prev IS NULL OR prev <> customer_hashdiff

WITH v AS (
    SELECT DISTINCT o_orderkey, snapshot_ts AS load_ts, o_custkey, o_orderstatus, o_totalprice, o_orderdate,
           o_orderpriority, o_clerk, o_shippriority, o_comment,
           md5(concat_ws('||',
               coalesce(CAST(o_custkey AS VARCHAR), '^^'),
               coalesce(regexp_replace(o_orderstatus, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(o_totalprice AS VARCHAR), '^^'),
               coalesce(CAST(o_orderdate AS VARCHAR), '^^'),
               coalesce(regexp_replace(o_orderpriority, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(o_clerk, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(o_shippriority AS VARCHAR), '^^'),
               coalesce(regexp_replace(o_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS order_hashdiff
    FROM order_snapshots WHERE o_orderkey IS NOT NULL AND o_orderkey <> -1
), o AS (
    SELECT *, lag(order_hashdiff) OVER (PARTITION BY o_orderkey ORDER BY load_ts, order_hashdiff) AS prev FROM v
)
SELECT md5(CAST(o_orderkey AS VARCHAR)) AS order_hk, o_orderkey, order_hashdiff, load_ts, 'ORDER_SOURCE' AS rsrc,
       o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment
FROM o WHERE prev IS NULL OR prev <> order_hashdiff

WITH s AS (
    SELECT *,
           CASE WHEN o_orderkey IS NOT NULL THEN md5(CAST(o_orderkey AS VARCHAR)) END AS order_hk,
           CASE WHEN o_custkey IS NOT NULL THEN md5(CAST(o_custkey AS VARCHAR)) END AS customer_hk
    FROM order_snapshots
)
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk,
       o_shippriority, o_comment, snapshot_ts AS load_ts, 'ORDER_SOURCE' AS rsrc, order_hk, customer_hk,
       CASE WHEN customer_hk IS NOT NULL OR order_hk IS NOT NULL
            THEN md5(coalesce(customer_hk, '^^') || '||' || coalesce(order_hk, '^^')) END
           AS link_customer_order_hk,
       md5(concat_ws('||',
           coalesce(CAST(o_custkey AS VARCHAR), '^^'),
           coalesce(regexp_replace(o_orderstatus, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(CAST(o_totalprice AS VARCHAR), '^^'),
           coalesce(CAST(o_orderdate AS VARCHAR), '^^'),
           coalesce(regexp_replace(o_orderpriority, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(o_clerk, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(CAST(o_shippriority AS VARCHAR), '^^'),
           coalesce(regexp_replace(o_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS order_hashdiff
FROM s

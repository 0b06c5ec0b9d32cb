WITH s AS (
    SELECT *,
           CASE WHEN l_orderkey IS NOT NULL OR l_linenumber IS NOT NULL
                THEN md5(coalesce(CAST(l_orderkey AS VARCHAR), '^^') || '||'
                         || coalesce(CAST(l_linenumber AS VARCHAR), '^^')) END AS lineitem_hk,
           CASE WHEN l_orderkey IS NOT NULL THEN md5(CAST(l_orderkey AS VARCHAR)) END AS order_hk
    FROM lineitem_snapshots
)
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
       l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode,
       l_comment, snapshot_ts AS load_ts, 'LINEITEM_SOURCE' AS rsrc, lineitem_hk, order_hk,
       CASE WHEN order_hk IS NOT NULL OR lineitem_hk IS NOT NULL
            THEN md5(coalesce(order_hk, '^^') || '||' || coalesce(lineitem_hk, '^^')) END
           AS link_order_lineitem_hk,
       md5(concat_ws('||',
           coalesce(CAST(l_partkey AS VARCHAR), '^^'),
           coalesce(CAST(l_suppkey AS VARCHAR), '^^'),
           coalesce(CAST(l_quantity AS VARCHAR), '^^'),
           coalesce(CAST(l_extendedprice AS VARCHAR), '^^'),
           coalesce(CAST(l_discount AS VARCHAR), '^^'),
           coalesce(CAST(l_tax AS VARCHAR), '^^'),
           coalesce(regexp_replace(l_returnflag, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(l_linestatus, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(CAST(l_shipdate AS VARCHAR), '^^'),
           coalesce(CAST(l_commitdate AS VARCHAR), '^^'),
           coalesce(CAST(l_receiptdate AS VARCHAR), '^^'),
           coalesce(regexp_replace(l_shipinstruct, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(l_shipmode, '([\\|^])', '\\\1', 'g'), '^^'),
           coalesce(regexp_replace(l_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS lineitem_hashdiff
FROM s

SELECT DISTINCT
       md5(CAST(l_orderkey AS VARCHAR) || '||' || coalesce(CAST(l_linenumber AS VARCHAR), '^^')) AS lineitem_hk,
       l_orderkey, l_linenumber,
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
           coalesce(regexp_replace(l_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS lineitem_hashdiff,
       snapshot_ts AS load_ts, 'LINEITEM_SOURCE' AS rsrc,
       l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
       l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment
FROM lineitem_snapshots
WHERE l_orderkey IS NOT NULL AND l_orderkey <> -1
  AND snapshot_ts = (SELECT max(snapshot_ts) FROM lineitem_snapshots)

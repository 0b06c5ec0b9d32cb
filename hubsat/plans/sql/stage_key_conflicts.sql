SELECT 'customer_snapshots' AS table_name, snapshot_ts, CAST(c_custkey AS VARCHAR) AS natural_key,
       count(DISTINCT (c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment)) AS payloads
FROM customer_snapshots WHERE c_custkey IS NOT NULL
GROUP BY snapshot_ts, c_custkey HAVING payloads > 1
UNION ALL
SELECT 'order_snapshots', snapshot_ts, CAST(o_orderkey AS VARCHAR),
       count(DISTINCT (o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment))
FROM order_snapshots WHERE o_orderkey IS NOT NULL
GROUP BY snapshot_ts, o_orderkey HAVING count(DISTINCT (o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment)) > 1
UNION ALL
SELECT 'lineitem_snapshots', snapshot_ts, CAST(l_orderkey AS VARCHAR) || '|' || CAST(l_linenumber AS VARCHAR),
       count(DISTINCT (l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
                       l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment))
FROM lineitem_snapshots WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY snapshot_ts, l_orderkey, l_linenumber
HAVING count(DISTINCT (l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
                       l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment)) > 1
UNION ALL
SELECT 'part_snapshots', snapshot_ts, CAST(p_partkey AS VARCHAR),
       count(DISTINCT (p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment))
FROM part_snapshots WHERE p_partkey IS NOT NULL
GROUP BY snapshot_ts, p_partkey HAVING count(DISTINCT (p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment)) > 1
UNION ALL
SELECT 'supplier_snapshots', snapshot_ts, CAST(s_suppkey AS VARCHAR),
       count(DISTINCT (s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment))
FROM supplier_snapshots WHERE s_suppkey IS NOT NULL
GROUP BY snapshot_ts, s_suppkey HAVING count(DISTINCT (s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment)) > 1
UNION ALL
SELECT 'partsupp_snapshots', snapshot_ts, CAST(ps_partkey AS VARCHAR) || '|' || CAST(ps_suppkey AS VARCHAR),
       count(DISTINCT (ps_availqty, ps_supplycost, ps_comment))
FROM partsupp_snapshots WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL
GROUP BY snapshot_ts, ps_partkey, ps_suppkey HAVING count(DISTINCT (ps_availqty, ps_supplycost, ps_comment)) > 1
UNION ALL
SELECT 'nation_snapshots', snapshot_ts, CAST(n_nationkey AS VARCHAR), count(DISTINCT (n_name, n_regionkey, n_comment))
FROM nation_snapshots WHERE n_nationkey IS NOT NULL
GROUP BY snapshot_ts, n_nationkey HAVING count(DISTINCT (n_name, n_regionkey, n_comment)) > 1
UNION ALL
SELECT 'region_snapshots', snapshot_ts, CAST(r_regionkey AS VARCHAR), count(DISTINCT (r_name, r_comment))
FROM region_snapshots WHERE r_regionkey IS NOT NULL
GROUP BY snapshot_ts, r_regionkey HAVING count(DISTINCT (r_name, r_comment)) > 1

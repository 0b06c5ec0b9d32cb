WITH v AS (
    SELECT DISTINCT o_orderkey, snapshot_ts AS load_ts,
           md5(concat_ws('||',
               coalesce(CAST(o_custkey AS VARCHAR), '^^'),
               coalesce(regexp_replace(o_orderstatus, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(o_totalprice AS VARCHAR), '^^'),
               coalesce(CAST(o_orderdate AS VARCHAR), '^^'),
               coalesce(regexp_replace(o_orderpriority, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(o_clerk, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(o_shippriority AS VARCHAR), '^^'),
               coalesce(regexp_replace(o_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS d,
           o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment
    FROM order_snapshots WHERE o_orderkey IS NOT NULL AND o_orderkey <> -1
), sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY o_orderkey ORDER BY load_ts, d) AS prev FROM v)
    WHERE prev IS NULL OR prev <> d
), newest AS (
    SELECT s.* FROM sat s
    JOIN (SELECT o_orderkey, max(load_ts) AS m FROM sat GROUP BY o_orderkey) x
      ON s.o_orderkey = x.o_orderkey AND s.load_ts = x.m
), hub AS (
    SELECT DISTINCT o_orderkey FROM order_snapshots WHERE o_orderkey IS NOT NULL
)
SELECT md5(CAST(h.o_orderkey AS VARCHAR)) AS order_hk, h.o_orderkey AS order_nk,
       n.o_custkey, n.o_orderstatus, n.o_totalprice, n.o_orderdate, n.o_orderpriority, n.o_clerk,
       n.o_shippriority, n.o_comment, n.load_ts AS satellite_load_ts
FROM hub h LEFT JOIN newest n ON n.o_orderkey = h.o_orderkey

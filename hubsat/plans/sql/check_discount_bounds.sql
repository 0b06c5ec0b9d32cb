SELECT lineitem_hk, l_orderkey, l_linenumber, l_discount FROM (
WITH
-- current line items: rebuilt hub and satellite of the newest batch
newest_lines AS (
    SELECT * FROM lineitem_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM lineitem_snapshots)
), line_hub AS (
    SELECT DISTINCT l_orderkey, l_linenumber FROM newest_lines
    WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
), line_sat AS (
    SELECT DISTINCT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount,
           l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct,
           l_shipmode, l_comment
    FROM newest_lines WHERE l_orderkey IS NOT NULL AND l_orderkey <> -1
), lines AS (
    SELECT h.l_orderkey, h.l_linenumber,
           md5(CAST(h.l_orderkey AS VARCHAR) || '||' || CAST(h.l_linenumber AS VARCHAR)) AS lineitem_hk,
           s.* EXCLUDE (l_orderkey, l_linenumber)
    FROM line_hub h LEFT JOIN line_sat s ON s.l_orderkey = h.l_orderkey AND s.l_linenumber = h.l_linenumber
),
-- current orders: every order key with all versions at its newest load
order_versions AS (
    SELECT DISTINCT o_orderkey, snapshot_ts AS load_ts, o_custkey, o_orderstatus, o_totalprice, o_orderdate,
           o_orderpriority, o_clerk, o_shippriority, o_comment
    FROM order_snapshots WHERE o_orderkey IS NOT NULL AND o_orderkey <> -1
), order_changes AS (
    SELECT * FROM (
        SELECT *, lag(md5(concat_ws('||',
                   coalesce(CAST(o_custkey AS VARCHAR), '^^'),
                   coalesce(regexp_replace(o_orderstatus, '([\\|^])', '\\\1', 'g'), '^^'),
                   coalesce(CAST(o_totalprice AS VARCHAR), '^^'),
                   coalesce(CAST(o_orderdate AS VARCHAR), '^^'),
                   coalesce(regexp_replace(o_orderpriority, '([\\|^])', '\\\1', 'g'), '^^'),
                   coalesce(regexp_replace(o_clerk, '([\\|^])', '\\\1', 'g'), '^^'),
                   coalesce(CAST(o_shippriority AS VARCHAR), '^^'),
                   coalesce(regexp_replace(o_comment, '([\\|^])', '\\\1', 'g'), '^^'))))
               OVER (PARTITION BY o_orderkey ORDER BY load_ts, md5(concat_ws('||',
                   coalesce(CAST(o_custkey AS VARCHAR), '^^'),
                   coalesce(regexp_replace(o_orderstatus, '([\\|^])', '\\\1', 'g'), '^^'),
                   coalesce(CAST(o_totalprice AS VARCHAR), '^^'),
                   coalesce(CAST(o_orderdate AS VARCHAR), '^^'),
                   coalesce(regexp_replace(o_orderpriority, '([\\|^])', '\\\1', 'g'), '^^'),
                   coalesce(regexp_replace(o_clerk, '([\\|^])', '\\\1', 'g'), '^^'),
                   coalesce(CAST(o_shippriority AS VARCHAR), '^^'),
                   coalesce(regexp_replace(o_comment, '([\\|^])', '\\\1', 'g'), '^^')))) AS prev,
               md5(concat_ws('||',
                   coalesce(CAST(o_custkey AS VARCHAR), '^^'),
                   coalesce(regexp_replace(o_orderstatus, '([\\|^])', '\\\1', 'g'), '^^'),
                   coalesce(CAST(o_totalprice AS VARCHAR), '^^'),
                   coalesce(CAST(o_orderdate AS VARCHAR), '^^'),
                   coalesce(regexp_replace(o_orderpriority, '([\\|^])', '\\\1', 'g'), '^^'),
                   coalesce(regexp_replace(o_clerk, '([\\|^])', '\\\1', 'g'), '^^'),
                   coalesce(CAST(o_shippriority AS VARCHAR), '^^'),
                   coalesce(regexp_replace(o_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS d
        FROM order_versions)
    WHERE prev IS NULL OR prev <> d
), orders AS (
    SELECT k.o_orderkey AS order_nk, c.o_custkey, c.o_orderdate
    FROM (SELECT DISTINCT o_orderkey FROM order_snapshots WHERE o_orderkey IS NOT NULL) k
    LEFT JOIN (SELECT o_orderkey, max(load_ts) AS m FROM order_changes GROUP BY o_orderkey) x
           ON x.o_orderkey = k.o_orderkey
    LEFT JOIN order_changes c ON c.o_orderkey = x.o_orderkey AND c.load_ts = x.m
),
-- geography: nation links with the names at the newest load of nation and region
nation_versions AS (
    SELECT DISTINCT n_nationkey, snapshot_ts AS load_ts, n_name, n_comment FROM nation_snapshots
    WHERE n_nationkey IS NOT NULL
), nation_changes AS (
    SELECT * FROM (SELECT *, lag((n_name, n_comment)) OVER (PARTITION BY n_nationkey ORDER BY load_ts,
                   md5(coalesce(regexp_replace(n_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
                       || coalesce(regexp_replace(n_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS prev
                   FROM nation_versions)
    WHERE prev IS NULL OR prev IS DISTINCT FROM (n_name, n_comment)
), nation_names AS (
    SELECT c.n_nationkey, c.n_name FROM nation_changes c
    JOIN (SELECT n_nationkey, max(load_ts) AS m FROM nation_changes GROUP BY n_nationkey) x
      ON x.n_nationkey = c.n_nationkey AND x.m = c.load_ts
), region_versions AS (
    SELECT DISTINCT r_regionkey, snapshot_ts AS load_ts, r_name, r_comment FROM region_snapshots
    WHERE r_regionkey IS NOT NULL
), region_changes AS (
    SELECT * FROM (SELECT *, lag((r_name, r_comment)) OVER (PARTITION BY r_regionkey ORDER BY load_ts,
                   md5(coalesce(regexp_replace(r_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
                       || coalesce(regexp_replace(r_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS prev
                   FROM region_versions)
    WHERE prev IS NULL OR prev IS DISTINCT FROM (r_name, r_comment)
), region_names AS (
    SELECT c.r_regionkey, c.r_name FROM region_changes c
    JOIN (SELECT r_regionkey, max(load_ts) AS m FROM region_changes GROUP BY r_regionkey) x
      ON x.r_regionkey = c.r_regionkey AND x.m = c.load_ts
), geography AS (
    SELECT l.n_nationkey AS nation_nk
    FROM (SELECT DISTINCT n_nationkey, n_regionkey FROM nation_snapshots
          WHERE n_nationkey IS NOT NULL AND n_regionkey IS NOT NULL) l
    LEFT JOIN nation_names nn ON nn.n_nationkey = l.n_nationkey
    LEFT JOIN region_names rn ON rn.r_regionkey = l.n_regionkey
),
-- suppliers: hub keys with every version at the newest load, then geography
supplier_changes AS (
    SELECT * FROM (
        SELECT *, lag(d) OVER (PARTITION BY s_suppkey ORDER BY load_ts, d) AS prev FROM (
            SELECT DISTINCT s_suppkey, snapshot_ts AS load_ts, s_nationkey,
                   md5(concat_ws('||',
                       coalesce(regexp_replace(s_name, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(regexp_replace(s_address, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(CAST(s_nationkey AS VARCHAR), '^^'),
                       coalesce(regexp_replace(s_phone, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(CAST(s_acctbal AS VARCHAR), '^^'),
                       coalesce(regexp_replace(s_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS d
            FROM supplier_snapshots WHERE s_suppkey IS NOT NULL AND s_suppkey <> -1))
    WHERE prev IS NULL OR prev <> d
), suppliers AS (
    SELECT k.s_suppkey AS supplier_nk, md5(CAST(k.s_suppkey AS VARCHAR)) AS supplier_hk
    FROM (SELECT DISTINCT s_suppkey FROM supplier_snapshots WHERE s_suppkey IS NOT NULL) k
    LEFT JOIN (SELECT s_suppkey, max(load_ts) AS m FROM supplier_changes GROUP BY s_suppkey) x
           ON x.s_suppkey = k.s_suppkey
    LEFT JOIN supplier_changes c ON c.s_suppkey = x.s_suppkey AND c.load_ts = x.m
    LEFT JOIN geography g ON g.nation_nk = c.s_nationkey
),
-- parts: hub keys with every version at the newest load
part_changes AS (
    SELECT * FROM (
        SELECT *, lag(d) OVER (PARTITION BY p_partkey ORDER BY load_ts, d) AS prev FROM (
            SELECT DISTINCT p_partkey, snapshot_ts AS load_ts,
                   md5(concat_ws('||',
                       coalesce(regexp_replace(p_name, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(regexp_replace(p_mfgr, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(regexp_replace(p_brand, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(regexp_replace(p_type, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(CAST(p_size AS VARCHAR), '^^'),
                       coalesce(regexp_replace(p_container, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(CAST(p_retailprice AS VARCHAR), '^^'),
                       coalesce(regexp_replace(p_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS d
            FROM part_snapshots WHERE p_partkey IS NOT NULL AND p_partkey <> -1))
    WHERE prev IS NULL OR prev <> d
), parts AS (
    SELECT k.p_partkey AS part_nk, md5(CAST(k.p_partkey AS VARCHAR)) AS part_hk
    FROM (SELECT DISTINCT p_partkey FROM part_snapshots WHERE p_partkey IS NOT NULL) k
    LEFT JOIN (SELECT p_partkey, max(load_ts) AS m FROM part_changes GROUP BY p_partkey) x
           ON x.p_partkey = k.p_partkey
    LEFT JOIN part_changes c ON c.p_partkey = x.p_partkey AND c.load_ts = x.m
),
-- present customers: newest version per key, seen in the newest tracked load
customer_versions AS (
    SELECT * FROM (
        SELECT *, lag(d) OVER (PARTITION BY c_custkey ORDER BY load_ts, d) AS prev FROM (
            SELECT DISTINCT c_custkey, snapshot_ts AS load_ts, c_nationkey,
                   md5(concat_ws('||',
                       coalesce(regexp_replace(c_name, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(regexp_replace(c_address, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(regexp_replace(c_phone, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(CAST(c_acctbal AS VARCHAR), '^^'),
                       coalesce(regexp_replace(c_mktsegment, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(regexp_replace(c_comment, '([\\|^])', '\\\1', 'g'), '^^'),
                       coalesce(CAST(c_nationkey AS VARCHAR), '^^'))) AS d
            FROM customer_snapshots WHERE c_custkey IS NOT NULL AND c_custkey <> -1))
    WHERE prev IS NULL OR prev <> d
), customer_newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY load_ts DESC, d DESC) AS rn
                   FROM customer_versions) WHERE rn = 1
), customers AS (
    SELECT n.c_custkey AS customer_nk, md5(CAST(n.c_custkey AS VARCHAR)) AS customer_hk
    FROM customer_newest n
    LEFT JOIN geography g ON g.nation_nk = n.c_nationkey
    WHERE (SELECT max(snapshot_ts) FROM customer_snapshots WHERE c_custkey = n.c_custkey)
        = (SELECT max(snapshot_ts) FROM customer_snapshots WHERE c_custkey IS NOT NULL)
),
cal AS (
    SELECT DATE '2020-01-01' AS first_day, DATE '2020-01-01' + INTERVAL 2189 DAY AS last_day
)
SELECT
    CASE WHEN o.o_orderdate BETWEEN (SELECT first_day FROM cal) AND (SELECT last_day FROM cal)
         THEN CAST(strftime(o.o_orderdate, '%Y%m%d') AS INTEGER) END AS order_date_key,
    s.supplier_hk, p.part_hk, c.customer_hk,
    CASE WHEN l.l_shipdate BETWEEN (SELECT first_day FROM cal) AND (SELECT last_day FROM cal)
         THEN CAST(strftime(l.l_shipdate, '%Y%m%d') AS INTEGER) END AS ship_date_key,
    CASE WHEN l.l_commitdate BETWEEN (SELECT first_day FROM cal) AND (SELECT last_day FROM cal)
         THEN CAST(strftime(l.l_commitdate, '%Y%m%d') AS INTEGER) END AS commit_date_key,
    l.lineitem_hk, l.l_orderkey, l.l_linenumber, l.l_quantity, l.l_extendedprice, l.l_discount, l.l_tax,
    CAST(l.l_extendedprice * (1 - l.l_discount) AS DECIMAL(38, 6)) AS net_price,
    CAST(l.l_extendedprice * (1 - l.l_discount) * (1 + l.l_tax) AS DECIMAL(38, 6)) AS sales_amount,
    l.l_returnflag, l.l_linestatus, l.l_shipinstruct, l.l_shipmode
FROM lines l
JOIN orders o ON o.order_nk = l.l_orderkey
LEFT JOIN suppliers s ON s.supplier_nk = l.l_suppkey
LEFT JOIN parts p ON p.part_nk = l.l_partkey
LEFT JOIN customers c ON c.customer_nk = o.o_custkey
) AS fact
WHERE l_discount < 0.00 OR l_discount > 0.10

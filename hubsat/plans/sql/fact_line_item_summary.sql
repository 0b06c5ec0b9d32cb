WITH newest AS (
    SELECT * FROM lineitem_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM lineitem_snapshots)
), hub AS (
    SELECT DISTINCT l_orderkey, l_linenumber FROM newest
    WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
), sat AS (
    SELECT DISTINCT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount,
           l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct,
           l_shipmode, l_comment
    FROM newest WHERE l_orderkey IS NOT NULL AND l_orderkey <> -1
), lines AS (
    SELECT s.* EXCLUDE (l_orderkey, l_linenumber)
    FROM hub h LEFT JOIN sat s ON h.l_orderkey = s.l_orderkey AND h.l_linenumber = s.l_linenumber
)
SELECT l_returnflag, l_linestatus,
       CAST(sum(l_quantity) AS DECIMAL(22, 2)) AS total_quantity_shipped,
       CAST(sum(l_extendedprice) AS DECIMAL(22, 2)) AS total_base_price,
       CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38, 4)) AS total_gross_sales,
       CAST(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS DECIMAL(38, 6)) AS total_net_sales,
       CAST(sum(l_quantity) AS DOUBLE) / count(l_quantity) AS avg_quantity_per_line,
       CAST(sum(l_extendedprice) AS DOUBLE) / count(l_extendedprice) AS avg_extended_price,
       CAST(sum(l_discount) AS DOUBLE) / count(l_discount) AS avg_discount_rate,
       count(*) AS line_item_count
FROM lines
GROUP BY l_returnflag, l_linestatus
ORDER BY l_returnflag NULLS FIRST, l_linestatus NULLS FIRST

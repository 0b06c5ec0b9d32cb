WITH newest AS (
    SELECT * FROM lineitem_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM lineitem_snapshots)
), hub AS (
    SELECT DISTINCT md5(CAST(l_orderkey AS VARCHAR) || '||' || CAST(l_linenumber AS VARCHAR)) AS lineitem_hk,
           CAST(l_orderkey AS VARCHAR) || '-' || CAST(l_linenumber AS VARCHAR) AS lineitem_nk
    FROM newest WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
), sat AS (
    SELECT DISTINCT md5(CAST(l_orderkey AS VARCHAR) || '||' || coalesce(CAST(l_linenumber AS VARCHAR), '^^')) AS lineitem_hk,
           l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
           l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment,
           snapshot_ts AS load_ts
    FROM newest WHERE l_orderkey IS NOT NULL AND l_orderkey <> -1
)
SELECT h.lineitem_hk, h.lineitem_nk,
       CAST(regexp_extract(h.lineitem_nk, '^(-?[0-9]+)-(-?[0-9]+)$', 1) AS BIGINT) AS l_orderkey,
       s.l_partkey, s.l_suppkey,
       CAST(regexp_extract(h.lineitem_nk, '^(-?[0-9]+)-(-?[0-9]+)$', 2) AS INTEGER) AS l_linenumber,
       s.l_quantity, s.l_extendedprice, s.l_discount, s.l_tax, s.l_returnflag, s.l_linestatus,
       s.l_shipdate, s.l_commitdate, s.l_receiptdate, s.l_shipinstruct, s.l_shipmode, s.l_comment,
       s.load_ts AS satellite_load_ts
FROM hub h LEFT JOIN sat s ON h.lineitem_hk = s.lineitem_hk

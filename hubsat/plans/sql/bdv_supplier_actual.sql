WITH v AS (
    SELECT DISTINCT s_suppkey, snapshot_ts AS load_ts, s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment,
           md5(concat_ws('||',
               coalesce(regexp_replace(s_name, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(s_address, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(s_nationkey AS VARCHAR), '^^'),
               coalesce(regexp_replace(s_phone, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(s_acctbal AS VARCHAR), '^^'),
               coalesce(regexp_replace(s_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS d
    FROM supplier_snapshots WHERE s_suppkey IS NOT NULL AND s_suppkey <> -1
), sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY s_suppkey ORDER BY load_ts, d) AS prev FROM v)
    WHERE prev IS NULL OR prev <> d
), newest AS (
    SELECT s.* FROM sat s
    JOIN (SELECT s_suppkey, max(load_ts) AS m FROM sat GROUP BY s_suppkey) x
      ON x.s_suppkey = s.s_suppkey AND x.m = s.load_ts
)
SELECT md5(CAST(h.s_suppkey AS VARCHAR)) AS supplier_hk, h.s_suppkey AS supplier_nk,
       n.s_name, n.s_address, n.s_nationkey, n.s_phone, n.s_acctbal, n.s_comment,
       CASE WHEN n.s_suppkey IS NOT NULL THEN md5(CAST(n.s_suppkey AS VARCHAR)) END AS satellite_hk
FROM (SELECT DISTINCT s_suppkey FROM supplier_snapshots WHERE s_suppkey IS NOT NULL) h
LEFT JOIN newest n ON n.s_suppkey = h.s_suppkey

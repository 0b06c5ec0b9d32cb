WITH v AS (
    SELECT DISTINCT ps_partkey, ps_suppkey, snapshot_ts AS load_ts, ps_availqty, ps_supplycost, ps_comment,
           md5(concat_ws('||',
               coalesce(CAST(ps_availqty AS VARCHAR), '^^'),
               coalesce(CAST(ps_supplycost AS VARCHAR), '^^'),
               coalesce(regexp_replace(ps_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS d
    FROM partsupp_snapshots WHERE ps_partkey IS NOT NULL OR ps_suppkey IS NOT NULL
), one AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY ps_partkey, ps_suppkey, load_ts ORDER BY d) = 1
), sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY load_ts, d) AS prev FROM one)
    WHERE prev IS NULL OR prev <> d
), newest AS (
    SELECT s.* FROM sat s
    JOIN (SELECT ps_partkey, ps_suppkey, max(load_ts) AS m FROM sat GROUP BY ps_partkey, ps_suppkey) x
      ON x.ps_partkey IS NOT DISTINCT FROM s.ps_partkey AND x.ps_suppkey IS NOT DISTINCT FROM s.ps_suppkey
     AND x.m = s.load_ts
), link AS (
    SELECT DISTINCT ps_partkey, ps_suppkey FROM partsupp_snapshots
    WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL
)
SELECT md5(md5(CAST(l.ps_partkey AS VARCHAR)) || '||' || md5(CAST(l.ps_suppkey AS VARCHAR))) AS link_part_supplier_hk,
       md5(CAST(l.ps_partkey AS VARCHAR)) AS part_hk, l.ps_partkey AS part_nk,
       md5(CAST(l.ps_suppkey AS VARCHAR)) AS supplier_hk, l.ps_suppkey AS supplier_nk,
       n.ps_availqty, n.ps_supplycost, n.ps_comment, n.load_ts AS satellite_load_ts
FROM link l
JOIN (SELECT DISTINCT p_partkey FROM part_snapshots WHERE p_partkey IS NOT NULL) hp ON hp.p_partkey = l.ps_partkey
JOIN (SELECT DISTINCT s_suppkey FROM supplier_snapshots WHERE s_suppkey IS NOT NULL) hs ON hs.s_suppkey = l.ps_suppkey
LEFT JOIN newest n ON n.ps_partkey = l.ps_partkey AND n.ps_suppkey = l.ps_suppkey

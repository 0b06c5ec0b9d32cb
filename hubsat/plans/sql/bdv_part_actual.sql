WITH v AS (
    SELECT DISTINCT p_partkey, snapshot_ts AS load_ts, p_name, p_mfgr, p_brand, p_type, p_size, p_container,
           p_retailprice, p_comment,
           md5(concat_ws('||',
               coalesce(regexp_replace(p_name, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(p_mfgr, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(p_brand, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(p_type, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(p_size AS VARCHAR), '^^'),
               coalesce(regexp_replace(p_container, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(p_retailprice AS VARCHAR), '^^'),
               coalesce(regexp_replace(p_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS d
    FROM part_snapshots WHERE p_partkey IS NOT NULL AND p_partkey <> -1
), sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY p_partkey ORDER BY load_ts, d) AS prev FROM v)
    WHERE prev IS NULL OR prev <> d
), newest AS (
    SELECT s.* FROM sat s
    JOIN (SELECT p_partkey, max(load_ts) AS m FROM sat GROUP BY p_partkey) x
      ON x.p_partkey = s.p_partkey AND x.m = s.load_ts
)
SELECT md5(CAST(h.p_partkey AS VARCHAR)) AS part_hk, h.p_partkey AS part_nk,
       n.p_name, n.p_mfgr, n.p_brand, n.p_type, n.p_size, n.p_container, n.p_retailprice, n.p_comment,
       CASE WHEN n.p_partkey IS NOT NULL THEN md5(CAST(n.p_partkey AS VARCHAR)) END AS satellite_hk
FROM (SELECT DISTINCT p_partkey FROM part_snapshots WHERE p_partkey IS NOT NULL) h
LEFT JOIN newest n ON n.p_partkey = h.p_partkey

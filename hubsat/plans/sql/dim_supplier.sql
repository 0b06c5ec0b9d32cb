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
), nation_sat AS (
    SELECT * FROM (
        SELECT *, lag(d) OVER (PARTITION BY n_nationkey ORDER BY load_ts, d) AS prev FROM (
            SELECT DISTINCT n_nationkey, snapshot_ts AS load_ts, n_name,
                   md5(coalesce(regexp_replace(n_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
                       || coalesce(regexp_replace(n_comment, '([\\|^])', '\\\1', 'g'), '^^')) AS d
            FROM nation_snapshots WHERE n_nationkey IS NOT NULL))
    WHERE prev IS NULL OR prev <> d
), nation_names AS (
    SELECT s.n_nationkey, s.n_name FROM nation_sat s
    JOIN (SELECT n_nationkey, max(load_ts) AS m FROM nation_sat GROUP BY n_nationkey) x
      ON x.n_nationkey = s.n_nationkey AND x.m = s.load_ts
), region_sat AS (
    SELECT * FROM (
        SELECT *, lag(d) OVER (PARTITION BY r_regionkey ORDER BY load_ts, d) AS prev FROM (
            SELECT DISTINCT r_regionkey, snapshot_ts AS load_ts, r_name,
                   md5(coalesce(regexp_replace(r_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
                       || coalesce(regexp_replace(r_comment, '([\\|^])', '\\\1', 'g'), '^^')) AS d
            FROM region_snapshots WHERE r_regionkey IS NOT NULL))
    WHERE prev IS NULL OR prev <> d
), region_names AS (
    SELECT s.r_regionkey, s.r_name FROM region_sat s
    JOIN (SELECT r_regionkey, max(load_ts) AS m FROM region_sat GROUP BY r_regionkey) x
      ON x.r_regionkey = s.r_regionkey AND x.m = s.load_ts
), geography AS (
    SELECT l.n_nationkey AS nation_nk, nn.n_name AS nation_name, rn.r_name AS region_name
    FROM (SELECT DISTINCT n_nationkey, n_regionkey FROM nation_snapshots
          WHERE n_nationkey IS NOT NULL AND n_regionkey IS NOT NULL) l
    LEFT JOIN nation_names nn ON nn.n_nationkey = l.n_nationkey
    LEFT JOIN region_names rn ON rn.r_regionkey = l.n_regionkey
)
SELECT md5(CAST(h.s_suppkey AS VARCHAR)) AS supplier_hk, h.s_suppkey AS supplier_nk,
       n.s_name AS supplier_name, n.s_address AS supplier_address, n.s_phone AS supplier_phone,
       n.s_acctbal AS supplier_account_balance, n.s_comment AS supplier_comment,
       g.nation_name, g.region_name
FROM (SELECT DISTINCT s_suppkey FROM supplier_snapshots WHERE s_suppkey IS NOT NULL) h
LEFT JOIN newest n ON n.s_suppkey = h.s_suppkey
LEFT JOIN geography g ON g.nation_nk = n.s_nationkey

WITH v AS (
    SELECT DISTINCT c_custkey, snapshot_ts AS load_ts, c_name, c_address, c_phone, c_acctbal, c_mktsegment,
           c_comment, c_nationkey,
           md5(concat_ws('||',
               coalesce(regexp_replace(c_name, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(c_address, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(c_phone, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(c_acctbal AS VARCHAR), '^^'),
               coalesce(regexp_replace(c_mktsegment, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(c_comment, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(c_nationkey AS VARCHAR), '^^'))) AS d
    FROM customer_snapshots WHERE c_custkey IS NOT NULL AND c_custkey <> -1
), sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY c_custkey ORDER BY load_ts, d) AS prev FROM v)
    WHERE prev IS NULL OR prev <> d
), newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY load_ts DESC, d DESC) AS rn FROM sat)
    WHERE rn = 1
), present AS (
    SELECT n.* FROM newest n
    WHERE (SELECT max(snapshot_ts) FROM customer_snapshots c WHERE c.c_custkey = n.c_custkey)
        = (SELECT max(snapshot_ts) FROM customer_snapshots WHERE c_custkey IS NOT NULL)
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
SELECT md5(CAST(p.c_custkey AS VARCHAR)) AS customer_hk, p.c_custkey AS customer_nk,
       p.c_name AS customer_name, p.c_address AS customer_address, p.c_phone AS customer_phone,
       p.c_acctbal AS customer_account_balance, p.c_mktsegment AS customer_market_segment,
       p.c_comment AS customer_comment, g.nation_name, g.region_name
FROM present p
LEFT JOIN geography g ON g.nation_nk = p.c_nationkey

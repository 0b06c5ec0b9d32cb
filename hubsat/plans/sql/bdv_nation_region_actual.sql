WITH nv AS (
    SELECT DISTINCT n_nationkey, snapshot_ts AS load_ts, n_name, n_comment,
           md5(coalesce(regexp_replace(n_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
               || coalesce(regexp_replace(n_comment, '([\\|^])', '\\\1', 'g'), '^^')) AS d
    FROM nation_snapshots WHERE n_nationkey IS NOT NULL
), nsat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY n_nationkey ORDER BY load_ts, d) AS prev FROM nv)
    WHERE prev IS NULL OR prev <> d
), nnew AS (
    SELECT s.* FROM nsat s
    JOIN (SELECT n_nationkey, max(load_ts) AS m FROM nsat GROUP BY n_nationkey) x
      ON s.n_nationkey = x.n_nationkey AND s.load_ts = x.m
), rv AS (
    SELECT DISTINCT r_regionkey, snapshot_ts AS load_ts, r_name, r_comment,
           md5(coalesce(regexp_replace(r_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
               || coalesce(regexp_replace(r_comment, '([\\|^])', '\\\1', 'g'), '^^')) AS d
    FROM region_snapshots WHERE r_regionkey IS NOT NULL
), rsat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY r_regionkey ORDER BY load_ts, d) AS prev FROM rv)
    WHERE prev IS NULL OR prev <> d
), rnew AS (
    SELECT s.* FROM rsat s
    JOIN (SELECT r_regionkey, max(load_ts) AS m FROM rsat GROUP BY r_regionkey) x
      ON s.r_regionkey = x.r_regionkey AND s.load_ts = x.m
), link AS (
    SELECT DISTINCT n_nationkey, n_regionkey FROM nation_snapshots
    WHERE n_nationkey IS NOT NULL AND n_regionkey IS NOT NULL
)
SELECT md5(CAST(l.n_nationkey AS VARCHAR)) AS nation_hk, l.n_nationkey AS nation_nk,
       nn.n_name AS nation_name, nn.n_comment AS nation_comment,
       md5(CAST(l.n_regionkey AS VARCHAR)) AS region_hk, l.n_regionkey AS region_nk,
       rn.r_name AS region_name, rn.r_comment AS region_comment
FROM link l
LEFT JOIN nnew nn ON nn.n_nationkey = l.n_nationkey
LEFT JOIN rnew rn ON rn.r_regionkey = l.n_regionkey

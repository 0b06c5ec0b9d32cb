WITH nation_first AS (
    SELECT n_nationkey, min(snapshot_ts) AS first_seen FROM nation_snapshots
    WHERE n_nationkey IS NOT NULL GROUP BY n_nationkey
)
SELECT md5(md5(CAST(c.c_custkey AS VARCHAR)) || '||' || md5(CAST(c.c_nationkey AS VARCHAR))) AS customer_nation_pk,
       md5(CAST(c.c_custkey AS VARCHAR)) AS customer_hk, md5(CAST(c.c_nationkey AS VARCHAR)) AS nation_hk,
       c.c_custkey AS customer_nk, c.c_nationkey AS nation_nk, min(c.snapshot_ts) AS load_date,
       'CUSTOMER_SOURCE' AS source
FROM customer_snapshots c
JOIN nation_first n ON c.c_nationkey = n.n_nationkey AND n.first_seen <= c.snapshot_ts
WHERE c.c_custkey IS NOT NULL
GROUP BY c.c_custkey, c.c_nationkey

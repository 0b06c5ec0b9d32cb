WITH v AS (
    SELECT DISTINCT c_custkey, snapshot_ts AS load_ts,
           md5(concat_ws('||',
               coalesce(regexp_replace(c_name, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(c_address, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(c_phone, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(c_acctbal AS VARCHAR), '^^'),
               coalesce(regexp_replace(c_mktsegment, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(c_comment, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(c_nationkey AS VARCHAR), '^^'))) AS d,
           c_name, c_address, c_phone, c_acctbal, c_mktsegment, c_comment, c_nationkey
    FROM customer_snapshots WHERE c_custkey IS NOT NULL AND c_custkey <> -1
), sat AS (
    SELECT * FROM (SELECT *, lag(d) OVER (PARTITION BY c_custkey ORDER BY load_ts, d) AS prev FROM v)
    WHERE prev IS NULL OR prev <> d
), newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY load_ts DESC, d DESC) AS rn FROM sat)
    WHERE rn = 1
), tracking AS (
    SELECT DISTINCT c_custkey, snapshot_ts AS load_date FROM customer_snapshots WHERE c_custkey IS NOT NULL
), seen AS (
    SELECT c_custkey, max(load_date) AS last_seen_date FROM tracking GROUP BY c_custkey
), prev_seen AS (
    SELECT t.c_custkey, max(t.load_date) AS previous_load_date
    FROM tracking t JOIN seen s ON s.c_custkey = t.c_custkey AND t.load_date < s.last_seen_date
    GROUP BY t.c_custkey
)
SELECT md5(CAST(n.c_custkey AS VARCHAR)) AS customer_hk, n.c_custkey AS customer_nk,
       CASE WHEN s.last_seen_date = (SELECT max(load_date) FROM tracking) THEN 'PRESENT' ELSE 'SOFT DELETED' END
           AS customer_status,
       s.last_seen_date, p.previous_load_date, n.load_ts AS attribute_load_ts,
       n.c_name, n.c_address, n.c_nationkey, n.c_phone, n.c_acctbal, n.c_mktsegment, n.c_comment
FROM newest n
LEFT JOIN seen s ON s.c_custkey = n.c_custkey
LEFT JOIN prev_seen p ON p.c_custkey = n.c_custkey

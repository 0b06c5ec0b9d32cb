WITH v AS (
    SELECT DISTINCT c_custkey, snapshot_ts AS load_ts, c_name, c_address, c_nationkey, c_phone, c_acctbal,
           c_mktsegment, c_comment,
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
), known AS (
    SELECT * FROM sat WHERE load_ts <= TIMESTAMP '2026-01-06 12:00:00'
), newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY load_ts DESC, d DESC) AS rn FROM known)
    WHERE rn = 1
), seen AS (
    SELECT c_custkey, max(snapshot_ts) AS last_seen_date FROM customer_snapshots
    WHERE c_custkey IS NOT NULL AND snapshot_ts <= TIMESTAMP '2026-01-06 12:00:00'
    GROUP BY c_custkey
)
SELECT n.c_custkey AS customer_nk,
       CASE WHEN s.last_seen_date = (SELECT max(last_seen_date) FROM seen) THEN 'PRESENT' ELSE 'SOFT DELETED' END
           AS customer_status,
       s.last_seen_date, n.c_name, n.c_address, n.c_nationkey, n.c_phone, n.c_acctbal, n.c_mktsegment, n.c_comment
FROM newest n LEFT JOIN seen s ON s.c_custkey = n.c_custkey

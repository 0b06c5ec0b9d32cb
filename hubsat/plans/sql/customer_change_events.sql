WITH batches AS (
    SELECT snapshot_ts AS b, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_b
    FROM (SELECT DISTINCT snapshot_ts FROM customer_snapshots)
), v AS (
    SELECT DISTINCT c_custkey, snapshot_ts AS b, c_name, c_address, c_nationkey, c_phone, c_acctbal,
           c_mktsegment, c_comment
    FROM customer_snapshots WHERE c_custkey IS NOT NULL
), present AS (
    SELECT c_custkey, b, count(*) AS payloads FROM v GROUP BY c_custkey, b
), firsts AS (
    SELECT c_custkey, min(b) AS first_b FROM present GROUP BY c_custkey
), common AS (
    SELECT x.c_custkey, x.b, count(*) AS n
    FROM v x JOIN batches bb ON bb.b = x.b
    JOIN v y ON y.c_custkey = x.c_custkey AND y.b = bb.prev_b
         AND y.c_name IS NOT DISTINCT FROM x.c_name AND y.c_address IS NOT DISTINCT FROM x.c_address
         AND y.c_nationkey IS NOT DISTINCT FROM x.c_nationkey AND y.c_phone IS NOT DISTINCT FROM x.c_phone
         AND y.c_acctbal IS NOT DISTINCT FROM x.c_acctbal AND y.c_mktsegment IS NOT DISTINCT FROM x.c_mktsegment
         AND y.c_comment IS NOT DISTINCT FROM x.c_comment
    GROUP BY x.c_custkey, x.b
), arrivals AS (
    SELECT p.c_custkey, p.b AS event_ts,
           CASE WHEN p.b = f.first_b THEN 'NEW'
                WHEN q.c_custkey IS NULL THEN 'RETURNED'
                WHEN NOT (p.payloads = q.payloads AND p.payloads = coalesce(c.n, 0)) THEN 'CHANGED' END AS event,
           p.payloads
    FROM present p
    JOIN firsts f ON f.c_custkey = p.c_custkey
    JOIN batches bb ON bb.b = p.b
    LEFT JOIN present q ON q.c_custkey = p.c_custkey AND q.b = bb.prev_b
    LEFT JOIN common c ON c.c_custkey = p.c_custkey AND c.b = p.b
), deletions AS (
    SELECT q.c_custkey, bb.b AS event_ts, 'DELETED' AS event, 0 AS payloads
    FROM present q JOIN batches bb ON bb.prev_b = q.b
    WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.c_custkey = q.c_custkey AND p.b = bb.b)
)
SELECT c_custkey, event_ts, event, CAST(payloads AS BIGINT) AS payloads FROM arrivals WHERE event IS NOT NULL
UNION ALL
SELECT c_custkey, event_ts, event, CAST(payloads AS BIGINT) FROM deletions

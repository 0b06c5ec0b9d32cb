-- Stock rows whose last landed payload differs from the first of the same snapshot.
WITH deliveries AS (
    SELECT *,
        row_number() OVER (PARTITION BY ps_partkey, ps_suppkey, snapshot_ts ORDER BY landed_ts) AS from_first,
        row_number() OVER (PARTITION BY ps_partkey, ps_suppkey, snapshot_ts ORDER BY landed_ts DESC) AS from_last
    FROM partsupp_snapshots
    WHERE ps_partkey IS NOT NULL OR ps_suppkey IS NOT NULL
)
SELECT o.ps_partkey, o.ps_suppkey, o.snapshot_ts AS load_ts,
    o.ps_availqty AS old_availqty, n.ps_availqty AS new_availqty,
    o.ps_supplycost AS old_supplycost, n.ps_supplycost AS new_supplycost,
    o.ps_comment AS old_comment, n.ps_comment AS new_comment
FROM deliveries o
JOIN deliveries n
    ON o.ps_partkey IS NOT DISTINCT FROM n.ps_partkey AND o.ps_suppkey IS NOT DISTINCT FROM n.ps_suppkey AND o.snapshot_ts = n.snapshot_ts
WHERE o.from_first = 1 AND n.from_last = 1
    AND (o.ps_availqty, o.ps_supplycost, o.ps_comment) IS DISTINCT FROM (n.ps_availqty, n.ps_supplycost, n.ps_comment)

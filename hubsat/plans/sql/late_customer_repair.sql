-- Presence of every customer at every load, with and without the rows that landed after the next snapshot.
WITH loads AS (
    SELECT snapshot_ts, lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
    FROM (SELECT DISTINCT snapshot_ts FROM customer_snapshots)
),
seen AS (
    SELECT c_custkey, snapshot_ts, bool_or(next_ts IS NULL OR landed_ts < next_ts) AS on_time
    FROM customer_snapshots JOIN loads USING (snapshot_ts)
    WHERE c_custkey IS NOT NULL
    GROUP BY ALL
),
statuses AS (
    SELECT k.c_custkey, l.snapshot_ts AS load_ts,
        CASE WHEN bool_or(s.on_time AND s.snapshot_ts = l.snapshot_ts) THEN 'PRESENT'
             WHEN bool_or(s.on_time AND s.snapshot_ts < l.snapshot_ts) THEN 'SOFT DELETED' END AS reported_status,
        CASE WHEN bool_or(s.snapshot_ts = l.snapshot_ts) THEN 'PRESENT'
             WHEN bool_or(s.snapshot_ts < l.snapshot_ts) THEN 'SOFT DELETED' END AS corrected_status
    FROM (SELECT DISTINCT c_custkey FROM seen) k CROSS JOIN loads l JOIN seen s ON s.c_custkey = k.c_custkey
    GROUP BY ALL
)
SELECT * FROM statuses WHERE reported_status IS DISTINCT FROM corrected_status

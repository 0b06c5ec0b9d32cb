-- Newest snapshot, one row per key: of the rows landed last, each column's greatest value.
WITH newest AS (
    SELECT * FROM lineitem_snapshots
    WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM lineitem_snapshots) AND l_orderkey <> -1 AND l_linenumber IS NOT NULL
),
lines AS (
    SELECT l_orderkey, l_linenumber, max(l_suppkey) AS l_suppkey, max(l_receiptdate) AS received, max(l_commitdate) AS due, max(snapshot_ts)::DATE AS today
    FROM newest
    JOIN (SELECT l_orderkey, l_linenumber, max(landed_ts) AS landed_ts FROM newest GROUP BY ALL) USING (l_orderkey, l_linenumber, landed_ts)
    GROUP BY l_orderkey, l_linenumber
),
suppliers AS (SELECT * FROM supplier_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM supplier_snapshots) AND s_suppkey IS NOT NULL),
names AS (
    SELECT s_suppkey, max(s_name) AS s_name
    FROM suppliers JOIN (SELECT s_suppkey, max(landed_ts) AS landed_ts FROM suppliers GROUP BY s_suppkey) USING (s_suppkey, landed_ts)
    GROUP BY s_suppkey
)
SELECT l_suppkey, any_value(s_name) AS supplier_name, count(*) AS line_items,
    count(*) FILTER (received <= today) AS received_lines,
    count(*) FILTER (received <= today AND received > due) AS late_lines,
    count(*) FILTER ((received > today OR received IS NULL) AND due < today) AS overdue_lines,
    avg(received - due) FILTER (received <= today) AS mean_delay_days
FROM lines LEFT JOIN names ON l_suppkey = s_suppkey
WHERE l_suppkey IS NOT NULL
GROUP BY l_suppkey

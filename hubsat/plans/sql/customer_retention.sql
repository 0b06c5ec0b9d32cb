-- Keys of every snapshot against those of every later one; a key is kept if it is in all snapshots of the range.
WITH held AS (SELECT DISTINCT c_custkey, snapshot_ts FROM customer_snapshots WHERE c_custkey IS NOT NULL),
loads AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS n FROM (SELECT DISTINCT snapshot_ts FROM customer_snapshots)),
pairs AS (SELECT a.snapshot_ts AS from_ts, b.snapshot_ts AS to_ts, b.n - a.n + 1 AS loads FROM loads a JOIN loads b ON a.n < b.n),
seen AS (
    SELECT from_ts, to_ts, loads, c_custkey, count(*) AS times, bool_or(snapshot_ts = from_ts) AS at_start, bool_or(snapshot_ts = to_ts) AS at_end
    FROM pairs JOIN held ON snapshot_ts BETWEEN from_ts AND to_ts
    GROUP BY ALL
)
SELECT from_ts, to_ts,
    count(*) FILTER (times = loads) AS kept,
    count(*) FILTER (at_start AND at_end AND times < loads) AS regained,
    count(*) FILTER (at_start AND NOT at_end) AS lost,
    count(*) FILTER (at_end AND NOT at_start) AS gained
FROM seen
GROUP BY from_ts, to_ts

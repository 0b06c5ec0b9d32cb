SELECT DISTINCT md5(CAST(l_orderkey AS VARCHAR) || '||' || CAST(l_linenumber AS VARCHAR)) AS lineitem_hk,
       CAST(l_orderkey AS VARCHAR) || '-' || CAST(l_linenumber AS VARCHAR) AS lineitem_nk,
       snapshot_ts AS load_ts, 'LINEITEM_SOURCE' AS rsrc, snapshot_ts AS first_seen_ts
FROM lineitem_snapshots
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
  AND snapshot_ts = (SELECT max(snapshot_ts) FROM lineitem_snapshots)

SELECT DISTINCT c_custkey, md5(CAST(c_custkey AS VARCHAR)) AS customer_hk,
       md5('RTS_CUSTOMER_EXISTENCE') AS existence_hashdiff, snapshot_ts AS load_ts,
       snapshot_ts AS load_date, 'CUSTOMER_SOURCE' AS source
FROM customer_snapshots
WHERE c_custkey IS NOT NULL

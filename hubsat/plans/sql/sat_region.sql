WITH v AS (
    SELECT DISTINCT r_regionkey, snapshot_ts AS load_ts, r_name, r_comment,
           md5(coalesce(regexp_replace(r_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
               || coalesce(regexp_replace(r_comment, '([\\|^])', '\\\1', 'g'), '^^')) AS region_hashdiff
    FROM region_snapshots WHERE r_regionkey IS NOT NULL
), o AS (
    SELECT *, lag(region_hashdiff) OVER (PARTITION BY r_regionkey ORDER BY load_ts, region_hashdiff) AS prev FROM v
)
SELECT md5(CAST(r_regionkey AS VARCHAR)) AS region_hk, r_regionkey, region_hashdiff, load_ts,
       'REGION_SOURCE' AS rsrc, r_name, r_comment
FROM o WHERE prev IS NULL OR prev <> region_hashdiff

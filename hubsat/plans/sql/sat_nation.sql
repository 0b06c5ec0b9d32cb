WITH v AS (
    SELECT DISTINCT n_nationkey, snapshot_ts AS load_ts, n_name, n_comment,
           md5(coalesce(regexp_replace(n_name, '([\\|^])', '\\\1', 'g'), '^^') || '||'
               || coalesce(regexp_replace(n_comment, '([\\|^])', '\\\1', 'g'), '^^')) AS nation_hashdiff
    FROM nation_snapshots WHERE n_nationkey IS NOT NULL
), o AS (
    SELECT *, lag(nation_hashdiff) OVER (PARTITION BY n_nationkey ORDER BY load_ts, nation_hashdiff) AS prev FROM v
)
SELECT md5(CAST(n_nationkey AS VARCHAR)) AS nation_hk, n_nationkey, nation_hashdiff, load_ts,
       'NATION_SOURCE' AS rsrc, n_name, n_comment
FROM o WHERE prev IS NULL OR prev <> nation_hashdiff

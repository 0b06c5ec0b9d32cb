WITH v AS (
    SELECT DISTINCT p_partkey, snapshot_ts AS load_ts, p_name, p_mfgr, p_brand, p_type, p_size, p_container,
           p_retailprice, p_comment,
           md5(concat_ws('||',
               coalesce(regexp_replace(p_name, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(p_mfgr, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(p_brand, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(regexp_replace(p_type, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(p_size AS VARCHAR), '^^'),
               coalesce(regexp_replace(p_container, '([\\|^])', '\\\1', 'g'), '^^'),
               coalesce(CAST(p_retailprice AS VARCHAR), '^^'),
               coalesce(regexp_replace(p_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS part_hashdiff
    FROM part_snapshots WHERE p_partkey IS NOT NULL AND p_partkey <> -1
), o AS (
    SELECT *, lag(part_hashdiff) OVER (PARTITION BY p_partkey ORDER BY load_ts, part_hashdiff) AS prev FROM v
)
SELECT md5(CAST(p_partkey AS VARCHAR)) AS part_hk, p_partkey, part_hashdiff, load_ts, 'PART_SOURCE' AS rsrc,
       p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment
FROM o WHERE prev IS NULL OR prev <> part_hashdiff

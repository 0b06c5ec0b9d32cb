WITH v AS (
    SELECT DISTINCT ps_partkey, ps_suppkey, snapshot_ts AS load_ts,
           md5(concat_ws('||',
               coalesce(CAST(ps_availqty AS VARCHAR), '^^'),
               coalesce(CAST(ps_supplycost AS VARCHAR), '^^'),
               coalesce(regexp_replace(ps_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS partsupp_hashdiff,
           ps_availqty, ps_supplycost, ps_comment
    FROM partsupp_snapshots
    WHERE ps_partkey IS NOT NULL OR ps_suppkey IS NOT NULL
), one AS (
    SELECT * FROM v
    QUALIFY row_number() OVER (PARTITION BY ps_partkey, ps_suppkey, load_ts ORDER BY partsupp_hashdiff) = 1
), o AS (
    SELECT *, lag(partsupp_hashdiff) OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY load_ts, partsupp_hashdiff) AS prev
    FROM one
)
SELECT md5(coalesce(CASE WHEN ps_partkey IS NOT NULL THEN md5(CAST(ps_partkey AS VARCHAR)) END, '^^') || '||'
           || coalesce(CASE WHEN ps_suppkey IS NOT NULL THEN md5(CAST(ps_suppkey AS VARCHAR)) END, '^^'))
           AS link_part_supplier_hk,
       ps_partkey, ps_suppkey, partsupp_hashdiff, load_ts, 'PARTSUPP_SOURCE' AS rsrc,
       ps_availqty, ps_supplycost, ps_comment
FROM o
WHERE prev IS NULL OR prev <> partsupp_hashdiff

WITH s AS (
    SELECT *,
           CASE WHEN ps_partkey IS NOT NULL THEN md5(CAST(ps_partkey AS VARCHAR)) END AS part_hk,
           CASE WHEN ps_suppkey IS NOT NULL THEN md5(CAST(ps_suppkey AS VARCHAR)) END AS supplier_hk
    FROM partsupp_snapshots
)
SELECT ps_partkey, ps_suppkey, ps_availqty, ps_supplycost, ps_comment, snapshot_ts AS load_ts,
       'PARTSUPP_SOURCE' AS rsrc, part_hk, supplier_hk,
       CASE WHEN part_hk IS NOT NULL OR supplier_hk IS NOT NULL
            THEN md5(coalesce(part_hk, '^^') || '||' || coalesce(supplier_hk, '^^')) END AS link_part_supplier_hk,
       md5(concat_ws('||',
           coalesce(CAST(ps_availqty AS VARCHAR), '^^'),
           coalesce(CAST(ps_supplycost AS VARCHAR), '^^'),
           coalesce(regexp_replace(ps_comment, '([\\|^])', '\\\1', 'g'), '^^'))) AS partsupp_hashdiff
FROM s

-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
), split AS (SELECT DISTINCT original, target FROM region_concordance WHERE mapping = 'fix_split'),
macro AS (SELECT DISTINCT regexp_replace(mapping, '_to_macro$', '') AS mrio, original, target
          FROM region_concordance WHERE mapping LIKE '%\_to\_macro' ESCAPE '\'),
step AS (
    SELECT y.table_id, t.mrio, coalesce(a.target, y.src_region) AS src_region, y.src_sector,
           coalesce(b.target, y.dst_region) AS dst_region, y.category, y.value
    FROM y_rep y JOIN tables t ON t.table_id = y.table_id
    LEFT JOIN split a ON a.original = y.src_region
    LEFT JOIN split b ON b.original = y.dst_region)
SELECT s.table_id, coalesce(a.target, s.src_region) AS src_region, s.src_sector,
       coalesce(b.target, s.dst_region) AS dst_region, s.category, sum(s.value) AS value
FROM step s
LEFT JOIN macro a ON a.mrio = s.mrio AND a.original = s.src_region
LEFT JOIN macro b ON b.mrio = s.mrio AND b.original = s.dst_region
GROUP BY ALL HAVING sum(s.value) <> 0

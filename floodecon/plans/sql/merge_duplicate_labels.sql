-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
)
SELECT table_id, src_region, src_sector, dst_region, dst_sector, sum(value) AS value
FROM (
    SELECT z.table_id, z.src_region, coalesce(a.target, z.src_sector) AS src_sector,
           z.dst_region, coalesce(b.target, z.dst_sector) AS dst_sector, z.value
    FROM z
    LEFT JOIN (SELECT DISTINCT original, target FROM sector_concordance WHERE mapping = 's16_to_4') a ON a.original = z.src_sector
    LEFT JOIN (SELECT DISTINCT original, target FROM sector_concordance WHERE mapping = 's16_to_4') b ON b.original = z.dst_sector)
GROUP BY ALL HAVING sum(value) <> 0

-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
), sec AS (SELECT DISTINCT original, target FROM sector_concordance WHERE mapping = 's16_to_6'),
reg AS (SELECT DISTINCT original, target FROM region_concordance WHERE mapping = 'fix_split')
SELECT replace(z.table_id, '_full_sectors_full_regions', '_s16_to_6_fix_split') AS table_id,
       coalesce(ra.target, z.src_region) AS src_region, coalesce(sa.target, z.src_sector) AS src_sector,
       coalesce(rb.target, z.dst_region) AS dst_region, coalesce(sb.target, z.dst_sector) AS dst_sector,
       sum(z.value) AS value
FROM z
LEFT JOIN sec sa ON sa.original = z.src_sector
LEFT JOIN sec sb ON sb.original = z.dst_sector
LEFT JOIN reg ra ON ra.original = z.src_region
LEFT JOIN reg rb ON rb.original = z.dst_region
GROUP BY ALL HAVING sum(z.value) <> 0

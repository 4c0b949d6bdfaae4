-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
)
SELECT z.table_id, z.src_region, z.src_sector, z.dst_region, z.dst_sector,
       CASE WHEN coalesce(o.output, 0.0) = 0 THEN 0.0 ELSE z.value / o.output END AS value
FROM z LEFT JOIN output o ON o.table_id = z.table_id AND o.region = z.src_region AND o.sector = z.src_sector

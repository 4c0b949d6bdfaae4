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
    SELECT table_id,
           CASE WHEN src_region IN ('WA', 'WE', 'WF', 'WL', 'WM') THEN 'ROW' ELSE src_region END AS src_region, src_sector,
           CASE WHEN dst_region IN ('WA', 'WE', 'WF', 'WL', 'WM') THEN 'ROW' ELSE dst_region END AS dst_region, dst_sector,
           value
    FROM z)
GROUP BY ALL HAVING sum(value) <> 0

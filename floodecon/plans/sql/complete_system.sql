-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
)
SELECT o.table_id, o.region, o.sector,
       CASE WHEN rt.table_id IS NULL AND i.published_total IS NOT NULL THEN i.published_total ELSE o.output END AS output,
       CASE WHEN rt.table_id IS NULL AND i.published_total IS NOT NULL THEN 'published' ELSE 'derived' END AS source
FROM output o
LEFT JOIN industries i ON i.table_id = o.table_id AND i.region = o.region AND i.sector = o.sector
LEFT JOIN (SELECT DISTINCT table_id FROM (
      SELECT table_id, src_region, src_sector FROM y_raw GROUP BY ALL HAVING sum(value) < 0 AND min(value) < 0)) rt
  ON rt.table_id = o.table_id

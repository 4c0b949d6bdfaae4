-- After shared/io_accounts.sql, whose relations it uses.
panel AS (
    SELECT table_id, year, region, sector, gva_native, gva, kstock_native, kstock,
           CASE WHEN sum(gva) OVER (PARTITION BY table_id, region) = 0 THEN NULL
                ELSE gva / sum(gva) OVER (PARTITION BY table_id, region) END AS gva_share,
           output_native, output, final_demand_native, final_demand
    FROM panel0
)
SELECT * FROM panel
